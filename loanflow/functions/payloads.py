"""Column functions for message payloads: decode, classify, parse and encode.

A payload is UTF-8 JSON holding an array of record objects or one object.
Parsing reads every field as text first and types it afterwards, so that
producer quirks (``12.0`` in an integer field, bare ``NaN``, float-shaped
ids and zip codes) are handled by explicit rules instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import LEGACY_KEYS, RECORD_SCHEMA
from .cells import pad_id, to_integer, whole_digits

# Every record field and legacy key, read as raw JSON text.
RAW_FIELDS = [f.name for f in RECORD_SCHEMA.fields] + list(LEGACY_KEYS.values())
# A field of our own, by which a parse shows that it got to the end of the text.
END_MARK = "_end_of_payload"
RAW_RECORD = T.StructType([T.StructField(name, T.StringType()) for name in [*RAW_FIELDS, END_MARK]])

# Parser options: accept NaN, keep to the standard otherwise.
PARSE_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# JSON's bare NaN as the parser renders it; a text "NaN" comes without the quotes.
_MISSING = ('"NaN"',)


def decode_payload(value="value") -> Column:
    """Message bytes as UTF-8 text; NULL stays NULL."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def is_complete_json(text: Column) -> Column:
    """Whether the text is valid UTF-8 and one JSON value, with nothing before or after it.

    A bare NaN counts as a value.  The parser ignores what follows a value, so the
    text is read as the first of an array's two elements, and the second must come back.
    """
    plain = F.regexp_replace(text, r"\bNaN\b", "null")
    both = F.from_json(F.concat(F.lit("["), plain, F.lit(f',"{END_MARK}"]')), T.ArrayType(T.StringType()),
                       {**PARSE_OPTIONS, "allowNonNumericNumbers": "false"})
    return F.is_valid_utf8(text) & F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == END_MARK), F.lit(False))


def parse_payload(text: Column) -> Column:
    """``array<struct>`` of raw text fields; a single object gives one element.

    NULL unless the whole text is JSON and an object or an array of objects.  The
    text is parsed once, together with a closing mark that must come back.  If a key
    is repeated in a record, its last value counts.
    """
    single = text.rlike(r"^\s*\{")
    wrapped = F.concat(F.when(single, F.lit("[[")).otherwise(F.lit("[")), text, F.when(single, F.lit("]")).otherwise(F.lit("")),
                       F.lit(f',[{{"{END_MARK}":"1"}}]]'))
    parsed = F.from_json(wrapped, T.ArrayType(T.ArrayType(RAW_RECORD)), PARSE_OPTIONS)

    def complete(p: Column) -> Column:
        records = F.get(p, F.lit(0))
        return ((F.size(p) == 2) & (F.get(F.get(p, F.lit(1)), F.lit(0))[END_MARK] == "1")
                & (~single | (F.size(records) == 1)) & ~F.exists(records, lambda r: r.isNull()))

    # The parser takes infinite numbers along with NaN; they are no JSON.
    infinite = text.contains("Infinity") | text.contains("-INF") | text.contains("+INF")
    strict = F.is_valid_utf8(text) & (~infinite | is_complete_json(text))
    # As the element of an array, the parse is evaluated once, however often it is looked at.
    return F.when(strict, F.get(F.get(F.filter(F.array(parsed), complete), F.lit(0)), F.lit(0)))


def payload_status(value: Column, text: Column, parsed: Column) -> Column:
    """NULL for a valid message, else why it is not: ``null_value``, ``not_json`` or ``bad_shape``."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(parsed.isNull(), F.when(is_complete_json(text), F.lit("bad_shape")).otherwise(F.lit("not_json"))))


def _present(c: Column) -> Column:
    """Raw text with JSON NaN turned into NULL."""
    return F.when(~c.isin(*_MISSING), c)


def _zip(c: Column) -> Column:
    """A zip code: digits as sent, a float-shaped number as its plain digits."""
    return F.when(c.rlike(r"^[0-9]+\z"), c).otherwise(F.coalesce(whole_digits(c), c))


# A date and time; some exports add a second fraction; an offset from UTC may follow.
_TIMESTAMP = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
              r"(?:(?<=\.[0-9]{6})[0-9]+)?(?:\.[0-9]+)?"
              r"(?:Z|([+-])([0-9]{2}):?([0-9]{2}))?\z")


def sent_timestamp(c: Column) -> Column:
    """The text as a zone-free timestamp (microseconds kept), NULL if any of it is something else.

    Some exports append a second fractional part (``...:29.780093.154852``),
    which is left out.  A time with an offset is given in UTC.
    """
    time, sign, hours, minutes = (F.regexp_extract(c, _TIMESTAMP, i) for i in range(1, 5))
    local = F.when(time != "", time).try_cast("timestamp_ntz")
    ahead = F.make_dt_interval(F.lit(0), hours.try_cast("int"), minutes.try_cast("int"))
    return F.when(sign == "+", local - ahead).when(sign == "-", local + ahead).otherwise(local)


INTEGER_FIELDS = [f.name for f in RECORD_SCHEMA.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]


def integer_values(raw: Column) -> Column:
    """The values of a raw element's ``INTEGER_FIELDS``, as one array.

    The rule runs over the array, not once for each field, which keeps the generated code
    small enough to be compiled.  Whole numbers (``12``, ``12.0``) count; other values give NULL.
    """
    return F.transform(F.array(*[raw[name] for name in INTEGER_FIELDS]), lambda text: to_integer(text, "bigint"))


def typed_record(raw: Column, integers: Column) -> list[Column]:
    """The 27 typed fields of one raw element and its ``integer_values``.

    Legacy ``nan_*`` keys fill the identity fields they stand for.
    ``ope_id`` is zero-padded to 8 when it is a whole number, ``zip_code``
    keeps its digits, and text is kept as sent.
    """
    fields = []
    for f in RECORD_SCHEMA.fields:
        name = f.name
        if name in INTEGER_FIELDS:
            value = F.get(integers, F.lit(INTEGER_FIELDS.index(name))).try_cast(f.dataType)
        else:
            value = _present(raw[name])
            if name in LEGACY_KEYS:
                value = F.coalesce(value, _present(raw[LEGACY_KEYS[name]]))
            if name == "ope_id":
                value = pad_id(value)
            elif name == "zip_code":
                value = _zip(value)
            elif isinstance(f.dataType, T.TimestampNTZType):
                value = sent_timestamp(value)
        fields.append(value.alias(name))
    return fields


def legacy_flags(raw: Column) -> Column:
    """Per identity field, whether the record sent it under its legacy key."""
    return F.struct(*[raw[legacy].isNotNull().alias(name) for name, legacy in LEGACY_KEYS.items()])


def encode_records(records: Column) -> Column:
    """A list of record structs as UTF-8 JSON bytes, NULL fields written as null
    and timestamps with microseconds."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
               "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return F.encode(F.to_json(records, options), "UTF-8")
