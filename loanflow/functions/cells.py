"""Column functions for cleaning cell and field values.

All of them are built from Spark SQL expressions, so they run inside
whole-stage code generation and work the same on batches and streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed around text: ASCII spaces and controls, the information
# separators and the Unicode space characters.  The same class works in Java
# and RE2 regular expressions.
WHITESPACE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_OUTER_WHITESPACE = f"^{WHITESPACE}+|{WHITESPACE}+$"

# Width of a zero-padded school id.
ID_WIDTH = 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often it is used.

    Without this, each use repeats the value's whole expression in the plan.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strip_space(c) -> Column:
    """Removes outer whitespace of any kind (``trim`` leaves tabs and newlines)."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def collapse_space(c) -> Column:
    """Strips outer whitespace and turns inner whitespace runs into one space."""
    return F.regexp_replace(strip_space(c), f"{WHITESPACE}+", " ")


def normalize_text(c) -> Column:
    """Outer whitespace removed, Unicode upper case; NULL stays NULL."""
    return F.upper(strip_space(c))


def normalize_name(c) -> Column:
    """A school name for matching: trimmed, inner whitespace collapsed, upper case."""
    return F.upper(collapse_space(c))


def state_key(c="state_code") -> Column:
    """The state a record belongs to: trimmed and upper-cased, NULL when nothing is left."""
    s = normalize_text(c)
    return F.when(s != "", s)


def _pad_expr(c: Column, width: int) -> Column:
    """Zero-pads text on the left to ``width``, after any sign, never truncating."""
    negative = c.startswith("-")
    digits = F.when(negative, c.substr(F.lit(2), F.length(c))).otherwise(c)
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    room = F.when(negative, F.lit(width - 1)).otherwise(F.lit(width))
    padded = F.when(F.length(digits) >= room, digits).otherwise(
        F.concat(F.repeat(F.lit("0"), room - F.length(digits)), digits))
    return F.concat(sign, padded)


# Sign, digits before and after the point, and exponent of a number.
_NUMBER = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,4}))?\z"


def whole_number(c) -> Column:
    """The value of text holding a whole number, as DECIMAL(38,0), else NULL.

    Outer whitespace, a fraction of zeros and an exponent are allowed: ``12.0``
    and ``1.2e1`` are 12, while ``1e-7`` and ``12.0000001`` are no whole numbers.
    """
    def value(text: Column) -> Column:
        parts = F.array(*[F.regexp_extract(text, _NUMBER, i) for i in (1, 2, 3)])
        return once(parts, lambda p: F.when(whole(F.length(p[0]), F.concat(p[0], p[1]), p[2]), text.try_cast("decimal(38,6)")))

    def whole(before: Column, digits: Column, exponent: Column) -> Column:
        # Digits after the point, once moved by the exponent, must all be zeros.
        used = F.length(F.rtrim(digits, F.lit("0")))
        return (digits != "") & ((used == 0) | (used <= before + F.coalesce(exponent.try_cast("int"), F.lit(0))))

    return once(strip_space(c), value).cast("decimal(38,0)")


def whole_digits(c) -> Column:
    """The plain digits (with sign) of text holding a whole number, else NULL."""
    return whole_number(c).cast("string")


def pad_id(c) -> Column:
    """A school id: a whole number's digits zero-padded to 8, other text as is."""
    c = _col(c)
    return once(whole_digits(c), lambda digits: F.when(digits.isNotNull(), _pad_expr(digits, ID_WIDTH)).otherwise(c))


def school_key(c="ope_id") -> Column:
    """A school: its ope_id zero-padded to 8 when it is all digits, else as stored."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), _pad_expr(c, ID_WIDTH)).otherwise(c)


def parse_number(c, fill=0) -> Column:
    """The lenient money rule: keep only digits, '.' and '-' and read a decimal.

    Empty, NULL and unreadable text (``'-'``, ``'1.2.3'``, ``'10-20'``) give
    ``fill``.  ``'$1,234.50'`` is 1234.5, ``'(500)'`` is 500, ``'<10'`` is 10.
    """
    parsed = F.regexp_replace(_col(c), r"[^0-9.\-]", "").try_cast("decimal(38,6)")
    return parsed if fill is None else F.coalesce(parsed, F.lit(fill).cast("decimal(38,6)"))


def to_integer(c, dtype: str) -> Column:
    """Text holding a whole number to ``int`` or ``bigint``; anything else NULL."""
    # Most texts are plain digits, which need no closer look.
    return F.coalesce(_col(c).try_cast(dtype), whole_number(c).try_cast(dtype))


def is_footer(c="school_name") -> Column:
    """A workbook's Totals line that reached the lake as a record."""
    return F.coalesce(normalize_text(c) == "TOTALS", F.lit(False))


def sum_or_zero(cols) -> Column:
    """Row-wise sum of columns with NULLs as 0."""
    total = None
    for c in cols:
        term = F.coalesce(_col(c), F.lit(0))
        total = term if total is None else total + term
    return total
