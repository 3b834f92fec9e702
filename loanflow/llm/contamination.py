"""Benchmark passages in training text, found through a positional inverted index.

A benchmark item's phrases are its windows of ten consecutive words.  Of each
phrase, the term that is rarest in the corpus is looked up: its postings give
the document, the position, and the words around it, which stand for the other
terms' postings there.  Shifted by its place in the phrase, a posting is a
match if the words around it are the phrase's own.  All work is done by
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Workspace, free_name

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases looked up in one pass over the documents; more are taken in further passes.
PHRASES_PER_PASS = 200_000


def words_of(text: str | Column) -> Column:
    """Words of a text: runs of digits, letters and all characters beyond ASCII, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS), "")


def phrases_of(items: DataFrame, window: int) -> DataFrame:
    """``(phrase, items)``: each distinct window of the items' words, with the ids that have it.

    An item with fewer words than ``window`` is one phrase; one without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), words_of("text").alias("words")) \
        .where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return words.select("item", "words", F.explode(starts).alias("at")) \
        .groupBy(F.slice("words", F.col("at"), window).alias("phrase")).agg(F.collect_set("item").alias("items"))


def keyed_words(docs: DataFrame) -> DataFrame:
    """Each document's id, a hash of its text that tells rows with one id apart, and its words.

    Explode the words with an ``_outer`` function: the plain ones make Spark
    split every text once more, to leave out texts without words beforehand.
    """
    return docs.select("doc_id", F.xxhash64("text").alias("print"), words_of("text").alias("words"))


def rarest_terms(space: Workspace, docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(number, term, place, phrase, items)``: each phrase with its rarest term and that term's 0-based place."""
    terms = space.save(phrases.select(F.explode("phrase").alias("term")).distinct(), "terms")
    counts = space.save(keyed_words(docs).select(F.explode_outer("words").alias("term")).join(terms, "term")
                        .groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    places = phrases.select("phrase", "items", F.posexplode("phrase").alias("place", "term"))
    # A term without a count occurs in no document, and neither does its phrase.
    rated = places.join(counts, "term", "left").groupBy("phrase").agg(
        F.first("items").alias("items"), F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place")).alias("r"))
    return rated.where("r.n > 0").select(F.xxhash64("phrase").alias("number"), F.col("r.term").alias("term"),
                                         F.col("r.place").alias("place"), "phrase", "items")


def phrase_matches(space: Workspace, docs: DataFrame, phrases: DataFrame, window: int) -> DataFrame:
    """``(doc_id, print, start, length, items, exact)``: where phrases occur in documents.

    ``exact`` rows hold the phrase word for word from the 0-based word ``start``.
    The others are proximity matches: all its words lie within ``window`` words
    of the rarest one, in any order.
    """
    anchors = space.save(rarest_terms(space, docs, phrases), "anchors")
    passes = 1 + anchors.count() // PHRASES_PER_PASS
    found = None
    for part in range(passes):
        # Bounded by PHRASES_PER_PASS, whatever the size of the benchmark.
        own = anchors.where(F.pmod("number", F.lit(passes)) == part)
        postings = keyed_words(docs).select("doc_id", "print", "words", F.posexplode_outer("words").alias("position", "term"))
        hits = postings.join(F.broadcast(own), "term").withColumn("start", F.col("position") - F.col("place"))
        around = F.slice("words", F.greatest(F.col("position") - (window - 2), F.lit(1)), 2 * window - 1)
        same = F.when(F.col("start") >= 0, F.slice("words", F.greatest("start", F.lit(0)) + 1, F.size("phrase"))
                      == F.col("phrase")).otherwise(False)
        hits = hits.select("doc_id", "print", "start", F.size("phrase").alias("length"), "items", same.alias("exact"),
                           (F.size(F.array_except("phrase", around)) == 0).alias("near")).where("exact or near")
        found = hits if found is None else found.unionByName(hits)
    return found.drop("near")


def _covered(spans: str) -> Column:
    """Words inside at least one of the spans ``(start, length)``."""
    return F.expr(f"""aggregate(array_sort({spans}), struct(0 AS upto, 0L AS n), (a, s) -> struct(
        greatest(a.upto, s.start + s.length) AS upto,
        a.n + greatest(0, s.start + s.length - greatest(a.upto, s.start)) AS n), a -> a.n)""")


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no phrase of ``items`` occurs, with all their columns."""
    with Workspace(docs.sparkSession, "contamination") as space:
        matches = phrase_matches(space, docs, space.save(phrases_of(items, window), "phrases"), window)
        key = free_name(docs, "hit")
        hit = space.save(matches.where("exact").select(F.struct("doc_id", "print").alias(key)).distinct(), "hit", keep=True)
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col(f"{key}.doc_id")) & (F.xxhash64("text") == F.col(f"{key}.print")), "left_anti")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark hits of each row of ``docs`` (``doc_id``, ``text``) in ``items`` (``item_id``, ``text``).

    Gives ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    n_near, items``: words in all and inside exact matches, the items matched,
    and the number of proximity matches.  Null texts have no words; items
    without an id count for ``n_hit`` alone; a repeated item counts once.
    Other columns are ignored.
    """
    with Workspace(docs.sparkSession, "contamination") as space:
        phrases = space.save(phrases_of(items, window), "phrases")
        matches = phrase_matches(space, docs, phrases, window)
        exact = F.when(F.col("exact"), F.struct("start", "length"))
        hits = space.save(matches.groupBy("doc_id", "print").agg(
            F.collect_set(exact).alias("spans"), F.count(F.when(~F.col("exact"), 1)).alias("n_near"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("items")))))).alias("items"))
            .select("doc_id", "print", _covered("spans").alias("n_hit"), "n_near", "items"), "hits")
        rows = keyed_words(docs).select("doc_id", "print", F.coalesce(F.size("words"), F.lit(0)).alias("n_words"))
        rows = rows.withColumn("n_words", F.greatest("n_words", F.lit(0)).cast("long"))
        same = rows["doc_id"].eqNullSafe(hits["doc_id"]) & (rows["print"] == hits["print"])
        listed = F.coalesce("items", F.array().cast("array<string>"))
        return space.save(rows.join(hits, same, "left").select(
            rows["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"), listed.alias("items")), "result", keep=True)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet")).drop("items")
