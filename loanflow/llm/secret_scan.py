"""Secrets in text: known shapes, and strings that pass for random.

Three shapes are always reported: values assigned to a telling name, access key
ids, and long hexadecimal runs.  Other long strings are tested for randomness.
The encoding that a string's characters fit gives its alphabet; a chi-squared
test compares the characters' counts with a uniform draw from it, a runs test
and the serial correlation look at their order.  In strings without digits, which
may be words or names, capitals must also be about as frequent as small letters.
Strings that a test shows not
to be random are set aside, with the false-discovery rate controlled among
strings of like length, with and without digits apart; what is left is reported.  All work is done by DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cells import once
from .common import Workspace, free_name

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}",
            "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"}
LEAST_ASSIGNED = 12
#: Share of non-random strings, among those set aside, that may be random.
FALSE_DISCOVERIES = 0.05
_ENCODINGS = (("[0-9]+", 10), ("[0-9a-f]+|[0-9A-F]+", 16), ("[A-Z2-7]+=*", 32), ("[0-9a-z]+|[0-9A-Z]+", 36),
              ("[A-Za-z]+", 52))


def _matches(text: str, kind: str) -> Column:
    """``(kind, place, gap, value)`` of a pattern's matches: the characters since the match before, and the match."""
    found = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("value"))
    rows = F.transform(found, lambda m, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("place"),
                                                    F.length(m["gap"]).alias("gap"), m["value"].alias("value")))
    none = F.array().cast("array<struct<kind:int,place:int,gap:int,value:string>>")
    # What follows the last match has no value.
    return F.when(F.col(text).rlike(PATTERNS[kind]), F.filter(rows, lambda m: m["value"].isNotNull())).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to about three digits."""
    return 1 / (1 + F.exp(F.greatest(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0)), F.lit(-600.0))))


def randomness(candidates: DataFrame) -> DataFrame:
    """Adds ``p``: how likely random characters would look as little random as ``value``.

    The least of the tests' probabilities, times their number: three, and a
    fourth for strings without digits, on their share of capitals.
    """
    alphabet = F.lit(64)
    for pattern, size in reversed(_ENCODINGS):
        alphabet = F.when(F.col("value").rlike(f"^(?:{pattern})$"), size).otherwise(alphabet)
    codes = F.expr("transform(split(value, ''), c -> cast(ascii(c) AS double))")
    rows = candidates.withColumn("alphabet", alphabet).withColumn("codes", codes).withColumn("n", F.size("codes").cast("double"))
    squares = F.expr("aggregate(array_distinct(codes), 0D, (a, c) -> a + pow(size(filter(codes, x -> x = c)), 2))")
    rows = rows.withColumn("chi", squares * F.col("alphabet") / F.col("n") - F.col("n")) \
        .withColumn("free", F.col("alphabet") - 1.0) \
        .withColumn("mean", F.expr("aggregate(codes, 0D, (a, c) -> a + c) / n"))
    spread = 2 / (9 * F.col("free"))
    uniform = (F.pow(F.col("chi") / F.col("free"), 1 / 3) - (1 - spread)) / F.sqrt(spread)
    rows = rows.withColumn("above", F.expr("transform(codes, c -> cast(c > mean AS int))")) \
        .withColumn("high", F.expr("cast(aggregate(above, 0, (a, c) -> a + c) AS double)")) \
        .withColumn("runs", F.expr("1D + aggregate(sequence(1, cast(n AS int) - 1), 0, "
                                   "(a, i) -> a + cast(above[i] != above[i - 1] AS int))")) \
        .withColumn("variance", F.expr("aggregate(codes, 0D, (a, c) -> a + pow(c - mean, 2))")) \
        .withColumn("serial", F.expr("aggregate(sequence(1, cast(n AS int) - 1), 0D, "
                                     "(a, i) -> a + (codes[i] - mean) * (codes[i - 1] - mean))"))
    low = F.col("n") - F.col("high")
    pairs = 2 * F.col("high") * low
    deviation = F.sqrt(F.greatest(pairs * (pairs - F.col("n")) / (F.col("n") * F.col("n") * (F.col("n") - 1)), F.lit(1e-9)))
    ordered = F.abs(F.col("runs") - 1 - pairs / F.col("n")) / deviation
    serial = F.abs(F.col("serial") / F.greatest("variance", F.lit(1e-9))) * F.sqrt("n")
    p = F.least(_upper_tail(uniform), 2 * _upper_tail(ordered), 2 * _upper_tail(serial))
    capitals, letters = (F.length(F.regexp_replace("value", f"[^{kept}]", "")) for kept in ("A-Z", "A-Za-z"))
    cases = F.abs(2 * capitals - letters) / F.sqrt(F.greatest(letters, F.lit(1)))
    p = F.when(F.col("value").rlike("[0-9]"), p * 3).otherwise(F.least(p, 2 * _upper_tail(cases)) * 4)
    return rows.select(*candidates.columns, F.least(p, F.lit(1.0)).alias("p"))


def random_strings(space: Workspace, candidates: DataFrame) -> DataFrame:
    """The candidates that no test shows to be other than random.

    Benjamini-Hochberg control within each doubling of length, with and without digits.  Probabilities
    are counted in steps of a tenth of their logarithm, so the ranking is over
    a few hundred rows whatever the number of strings.
    """
    tested = space.save(randomness(candidates).withColumn("lengths", F.floor(F.log2(F.length("value") + 0.0)) * 2 + F.col("value").rlike("[0-9]").cast("int")).withColumn(
        "step", F.ceil(10 * F.log(F.greatest("p", F.lit(1e-12))))), "tested")
    steps = tested.groupBy("lengths", "step").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("lengths").orderBy("step")
    ranked = steps.select("lengths", "step", F.sum("n").over(upto).alias("rank"),
                          F.sum("n").over(Window.partitionBy("lengths")).alias("all"))
    passing = F.exp(F.col("step") / 10) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all")
    limits = ranked.groupBy("lengths").agg(F.max(F.when(passing, F.col("step"))).alias("limit"))
    return tested.join(limits, "lengths").where("limit is null or step > limit")


def _telling(matches: DataFrame) -> DataFrame:
    """Leaves out assigned values that are too short, and other strings that could hardly be keys."""
    value = F.col("value")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") | value.rlike("[a-z]") & value.rlike("[A-Z]")
    assigned = F.length(F.regexp_extract("value", ASSIGN, 2)) >= LEAST_ASSIGNED
    return matches.where(F.when(F.col("kind") == KINDS.index("random"), mixed)
                         .when(F.col("kind") == KINDS.index("assign"), assigned).otherwise(True))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, print, spans)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` are structs ``(start, kind, end, value)`` by start, then kind, in code
    points, with ends exclusive and ``kind`` a position in ``KINDS``.  ``print`` is a
    hash of the text.  Null texts are empty.  Other columns are ignored.

    Matches are counted up and compared as rows, in windows over a text's own, so the
    time grows with their number, not with its square.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = F.col("kind") < KINDS.index("random")
    with Workspace(docs.sparkSession, "secrets") as space:
        found = space.save(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("print"),
                                       F.concat(*[_matches("text", kind) for kind in KINDS]).alias("matches")), "found")
        so_far = Window.partitionBy("row", "kind").orderBy("place")
        placed = found.select("row", F.inline("matches")) \
            .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int")) \
            .withColumn("start", F.col("end") - F.length("value"))
        # A string inside a known shape is that shape's.
        own = Window.partitionBy("row")
        before = F.max(F.when(known, F.col("end"))).over(
            own.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1))
        # Backwards, since a window up to the last row is gone through again for each row.
        after = F.min(F.when(known, F.col("start"))).over(
            own.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1))
        free = (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end"))
        spans = space.save(_telling(placed).withColumns({"before": before, "after": after}).where(known | free)
                           .select("row", F.struct("start", "kind", "end", "value").alias("span")), "spans")
        kind = F.col("span.kind")
        candidates = spans.where(kind == KINDS.index("random")).select("row", "span", "span.value")
        listed = spans.where(kind < KINDS.index("random")).unionByName(random_strings(space, candidates).select("row", "span")) \
            .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
        none = F.array().cast(listed.schema["spans"].dataType)
        return space.save(found.join(listed, "row", "left").select(
            "doc_id", "print", F.coalesce("spans", none).alias("spans")), "result", keep=True)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _cuts(spans: DataFrame) -> DataFrame:
    """``(doc_id, print, cuts)``: the places that the spans cover, each as one ``(start, end)``, in order."""
    order = Window.partitionBy("doc_id", "print").orderBy("start", "kind")
    upto = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = spans.where(F.size("spans") > 0).select("doc_id", "print", F.inline("spans")).withColumn("upto", upto)
    rows = rows.withColumn("cut", F.sum(F.when(F.col("start") < F.col("upto"), 0).otherwise(1)).over(order))
    cuts = rows.groupBy("doc_id", "print", "cut").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return cuts.groupBy("doc_id", "print").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))


#: Cuts that are made in one part of a text; finding a place in a text takes longer the further on it is.
CUTS_TOGETHER = 500


def _replaced(text: Column, cuts: Column, mark: str) -> Column:
    """The text with ``mark`` in place of each cut."""
    def end_before(some: Column, i: Column, first: Column) -> Column:
        return F.when(i == 0, first).otherwise(F.get(some, i - 1)["end"])

    def part(first: Column) -> Column:
        own, start = F.slice(cuts, first + 1, CUTS_TOGETHER), end_before(cuts, first, F.lit(0))
        return once(F.struct(own.alias("own"), start.alias("start")), lambda p: once(
            F.substring(text, p["start"] + 1, F.element_at(p["own"], -1)["end"] - p["start"]), lambda piece: F.concat(
                F.array_join(F.transform(p["own"], lambda c, i: F.substring(
                    piece, end_before(p["own"], i, p["start"]) - p["start"] + 1, c["start"] - end_before(p["own"], i, p["start"]))), mark),
                F.lit(mark))))

    parts = F.transform(F.sequence(F.lit(0), F.size(cuts) - 1, F.lit(CUTS_TOGETHER)), part)
    return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(cuts, -1)["end"] + 1, F.length(text)))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``, and ``n_chars``, if there, brought up to date."""
    key = free_name(docs, "secrets")
    found = _cuts(secret_spans(docs).distinct()).select(F.struct("doc_id", "print", "cuts").alias(key))
    rows = docs.join(found, F.col("doc_id").eqNullSafe(F.col(f"{key}.doc_id")) & (F.xxhash64("text") == F.col(f"{key}.print")), "left")
    clean = F.col(key).isNull()
    rows = rows.withColumn("text", F.when(clean, F.col("text")).otherwise(_replaced(F.col("text"), F.col(f"{key}.cuts"), mark)))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(clean, F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts and digests of the known shapes, and all spans."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", *[count(k) for k in KINDS[:3]],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), count("random"))
