"""Record linkage: school entities through shared keys, and near-duplicate names.

Entities are the connected components of a bipartite graph between school
identities and the keys they carry (an ope_id, or a name + zip5 + state).
Labels spread by minimum along edges, one join and two aggregations per
round; each round's labels are cut from the lineage with a reliable
checkpoint so a lost executor never replays earlier rounds.  Rounds stop
when no label changes (the graph's diameter bounds their number).

Near-duplicate names come from a prefix-filtered join: names that share one of
their rarest 3-grams become candidates, and every candidate's exact Jaccard
similarity decides.  Frequent grams, which would pair most names, aren't joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.cells import is_footer, normalize_name, normalize_text, school_key
from ...operators.ordinals import with_ordinal
from ...session import cut_lineage
from ...sources.tables import loan_records


def school_identities(lake: DataFrame) -> DataFrame:
    """Distinct identities (ope_id, name, zip5, state) of non-footer rows."""
    return lake.where(~is_footer("school_name")).select(
        school_key("ope_id").alias("ope_id"), normalize_name("school_name").alias("name"),
        F.substring("zip_code", 1, 5).alias("zip5"), normalize_text("state_code").alias("state")).distinct()


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)``: the smallest node id reachable through shared keys.

    ``edges`` holds one row per (node, key), with ``node`` a comparable id.
    Each round spreads the smallest label across every key, then lets each
    node take its label's own label (pointer jumping), which halves the
    remaining distance along a chain.  Rounds continue until no label
    changes; labels only decrease, so this always ends, after a number of
    rounds that grows with the log of the longest chain.
    """
    labels = cut_lineage(edges.select(node).distinct().withColumn("label", F.col(node)))
    edges = cut_lineage(edges.select(node, key).distinct())
    while True:
        key_labels = edges.join(labels, node).groupBy(key).agg(F.min("label").alias("_kl"))
        proposed = edges.join(key_labels, key).groupBy(node).agg(F.min("_kl").alias("_new"))
        spread = labels.join(proposed, node, "left").select(
            node, F.least(F.col("label"), F.coalesce("_new", "label")).alias("_label"), F.col("label").alias("_old"))
        parents = spread.select(F.col(node).alias("_parent"), F.col("_label").alias("_grand"))
        jumped = spread.join(parents, spread["_label"] == parents["_parent"], "left").select(
            node, F.least(F.col("_label"), F.coalesce("_grand", "_label")).alias("label"), "_old")
        jumped = cut_lineage(jumped)
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def school_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct school identity with its entity (smallest ope_id of its group) and group size."""
    ids = with_ordinal(school_identities(loan_records(spark, folder)),
                       [F.col(c).asc_nulls_first() for c in ("ope_id", "name", "zip5", "state")], "node")
    by_id = ids.where(F.col("ope_id").isNotNull()).select("node", F.concat(F.lit("o|"), "ope_id").alias("key"))
    complete = F.col("name").isNotNull() & F.col("zip5").isNotNull() & F.col("state").isNotNull()
    by_place = ids.where(complete).select("node", F.concat_ws("|", F.lit("n"), "name", "zip5", "state").alias("key"))
    edges = by_id.unionByName(by_place)
    components = connected_components(edges)
    nodes = ids.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = nodes.groupBy("component").agg(F.min("ope_id").alias("entity"), F.count(F.lit(1)).alias("group_size"))
    return nodes.join(groups, "component").select("ope_id", "name", "zip5", "state", "entity", "group_size")


def _gram_code(gram) -> Column:
    """A 3-character gram as one exact long: three 21-bit code points."""
    def point(i):
        return F.ascii(F.substring(gram, i, 1)).cast("long")
    return point(1) * (1 << 42) + point(2) * (1 << 21) + point(3)


def gram_ids(names: DataFrame) -> DataFrame:
    """``(name, ids)``: each name of 3 or more characters with its distinct 3-grams as longs."""
    grams = F.transform(F.sequence(F.lit(1), F.length("name") - 2), lambda i: F.substring("name", i, 3))
    return names.where(F.length("name") >= 3).select(
        "name", F.array_distinct(F.transform(grams, _gram_code)).alias("ids"))


def ordered_grams(names: DataFrame) -> DataFrame:
    """``(name, n, ids, sketch)``: each distinct name's 3-grams, those rarest among all names first.

    ``sketch`` has a bit for each of 64 groups of grams: whether the name has an odd number of them.
    """
    rows = cut_lineage(gram_ids(names.select("name").distinct())).select("name", F.explode("ids").alias("gram"))
    counts = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(gram), 64) as int))")
    ordered = rows.join(counts, "gram").groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("names", "gram"))).alias("grams"), F.bit_xor(bit).alias("sketch"))
    return ordered.select("name", F.size("grams").alias("n"), F.col("grams.gram").alias("ids"), "sketch")


def candidate_pairs(table: DataFrame, threshold: float) -> DataFrame:
    """``(name_a, name_b)``: pairs of names that may reach ``threshold``, among them all that do.

    Similar names share at least ``threshold`` of either one's grams, so they
    share one within the rarest ``n - threshold * n + 1`` of each.  Only those
    are joined.  The grams from the first shared one on must still suffice, and
    the sketches may differ in no more bits than similar names have grams that
    the other lacks.  Most names that merely end alike fail that inside the join,
    so they are never written.
    """
    least = F.ceil(F.col("n") * threshold - 1e-9)
    rare = table.select("name", "n", "sketch", F.posexplode(F.slice("ids", F.lit(1), (F.col("n") - least + 1).cast("int")))
                        .alias("at", "gram"))
    a, b = rare.alias("a"), rare.alias("b")
    grams = F.col("a.n") + F.col("b.n")
    left = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    enough = left * (1 + threshold) >= grams * threshold - 1e-9
    differing = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch")))
    close = differing * (1 + threshold) <= grams * (1 - threshold) + 1e-9
    return a.join(b, (F.col("a.gram") == F.col("b.gram")) & close & enough & (F.col("a.name") < F.col("b.name"))) \
        .select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")).distinct()


def near_duplicate_pairs(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of distinct names whose 3-gram Jaccard similarity is at least ``threshold``.

    Candidates come from the names' rarest grams; each one's exact similarity
    then decides.  The table of names and grams is written once to the shared
    checkpoint folder.
    """
    table = cut_lineage(ordered_grams(names))
    ga = table.select(F.col("name").alias("name_a"), F.col("ids").alias("ia"))
    gb = table.select(F.col("name").alias("name_b"), F.col("ids").alias("ib"))
    common = F.size(F.array_intersect("ia", "ib"))
    scored = candidate_pairs(table, threshold).join(ga, "name_a").join(gb, "name_b").select(
        "name_a", "name_b", (common / (F.size("ia") + F.size("ib") - common)).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)


def near_duplicate_school_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of school names that are near copies (3-gram Jaccard >= 0.8)."""
    lake = loan_records(spark, folder).where(~is_footer("school_name"))
    names = lake.select(normalize_name("school_name").alias("name")).where(F.col("name").isNotNull())
    return near_duplicate_pairs(names)
