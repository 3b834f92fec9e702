"""Near-copy groups: an exact Jaccard join of word-shingle sets.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  Three steps find all links without comparing all pairs:

1. *Signatures.*  Sets that similar differ in at most ``d`` shingles, where
   ``d`` follows from their sizes.  Each set is split by hash into more than
   ``d`` groups, so at least one group is the same in both.  A document's
   signatures are the contents of its ``d + 1`` most telling groups; documents
   without a signature in common can't link.  Which groups are left out is
   decided by their contents alone, so both documents leave out the same ones.
2. *Count-vector R-tree.*  Within a set of documents that signatures connect,
   shingles are hashed into groups again and the group counts are a point.
   Points in sorted order fill leaves with bounding boxes.  The sum of
   coordinate minima bounds the overlap of two boxes, and of two points.
3. *Verification.*  What the bounds leave is compared shingle by shingle.

Links are returned as far as they join groups: once two documents are known to
be connected, further links between their groups are not looked for.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordinals import with_ordinal
from ..plans.lake.linkage import connected_components
from .common import LOWER, Workspace, free_name, key_groups, mix, slices, text_bytes, word_hashes

_U = np.uint64
POINT_GROUPS = 64
BOX_GROUPS = 16
MIN_LEAF = 64
MAX_LEAF = 2048
SPARE_GROUPS = 0.35
#: One document in so many shows which shingles are common, and at most so many of those are sent to every task.
COMMON_SAMPLE = 20
COMMON_SHINGLES = 200_000
#: Signatures are matched in so many turns, each with its share of them, so that a shuffle holds only that share.
TURNS = 4


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``words``-word shingles, A-Z in lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes = word_hashes(text.translate(LOWER).split())
    width = min(words, len(hashes))
    if not width:
        return hashes
    rows = len(hashes) - width + 1
    total = np.full(rows, width, np.uint64)
    for i in range(width):
        total = mix(total + hashes[i:i + rows])
    return np.unique(total)


def size_classes(largest: int, ratio: float = 1.5) -> list[int]:
    """First set size of each size class: 1, 2, 3, 4, 6, 9 ... beyond ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * ratio)))
    return starts


_CLASSES = size_classes(1 << 40)


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Signatures of one set, at least one of which any linked set shares.

    A set has signatures in its own size class and in those of larger sets
    that may link with it.  Groups with the fewest shingles outside ``common``
    are left out first, so that a passage in many texts makes no signatures.
    """
    n = len(shingles)
    if not n:
        return shingles
    found = []
    contents = mix(shingles)
    rare = (common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles).astype(np.int64) \
        if len(common) else np.ones(n, np.int64)
    own = bisect_right(_CLASSES, n) - 1
    for c in range(own, bisect_right(_CLASSES, 100 * n // percent)):
        differing = (100 - percent) * 2 * (_CLASSES[c + 1] - 1) // (100 + percent)
        spare = int(np.ceil(SPARE_GROUPS * differing))
        groups = differing + 1 + spare
        # Groups are ranges of the hash, so each is a run of the sorted set.
        group = ((shingles >> _U(32)) * _U(groups)) >> _U(32)
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        counts = np.diff(np.r_[starts, n])
        content = np.add.reduceat(contents, starts)
        empty = groups - len(starts)
        keys = mix(content + mix(group[starts] + _U(c << 40)))
        if empty < spare:
            order = np.lexsort((keys, counts, np.add.reduceat(rare, starts)))
            keys = keys[order[spare - empty:]]
        elif empty > spare:
            # Rare, in tiny sets: empty groups count among the signatures.
            absent = np.setdiff1d(np.arange(groups, dtype=np.uint64), group[starts])
            blank = np.sort(mix(mix(absent + _U(c << 40))))
            keys = np.r_[keys, blank[spare:]]
        found.append(keys)
    return np.concatenate(found)


def group_counts(shingles: np.ndarray, groups: int) -> np.ndarray:
    """How many of a set's shingles fall into each of ``groups`` groups, a power of two."""
    return np.bincount((shingles & _U(groups - 1)).astype(np.int64), minlength=groups)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum([len(r) for r in rows])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows), kind))


def _profile(words: int, percent: int, common: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, prints, boxes, keys = [], [], [], [[] for _ in range(TURNS)]
            for text in text_bytes(part.column(1)):
                s = shingle_set(text, words)
                sizes.append(len(s))
                prints.append(np.array([s.sum(dtype=np.uint64), mix(s ^ _U(1)).sum(dtype=np.uint64)]).tobytes())
                boxes.append(group_counts(s, BOX_GROUPS))
                found = signatures(s, percent, common.value)
                turn = found % _U(TURNS)
                for t in range(TURNS):
                    keys[t].append(found[turn == t].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), _lists(boxes, pa.int32()),
                 *[_lists(k, pa.int64()) for k in keys]],
                ["doc_id", "n_shingles", "content", "box", *[f"signatures{t}" for t in range(TURNS)]])
    return run


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles of several documents in a sample, the most frequent first to be taken; sorted.

    They only steer which signatures are used: links don't depend on them.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [shingle_set(t, words) for t in text_bytes(part.column(0))]
            keys, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 3")
    top = counts.orderBy(F.desc("n"), "key").limit(COMMON_SHINGLES).toArrow()
    return np.sort(top["key"].to_numpy().view(np.uint64))


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties each row to the first of its run of equal signatures in this partition.

    A partition's first and last run may go on next door: their heads are given
    with the signature itself.
    """
    key, head, first = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        ids = batch.column(1).to_numpy()
        new = np.r_[key is None or keys[0] != key, keys[1:] != keys[:-1]]
        at = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
        heads = np.where(at >= 0, ids[at], head if head is not None else 0)
        linked = heads != ids
        opened = [(int(keys[0]), int(ids[0]))] if first else []
        pairs = np.unique(np.stack([heads[linked], ids[linked]]), axis=1) if linked.any() else np.empty((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[pairs[0], [i for _, i in opened]].astype(np.int64)),
             pa.array(np.r_[pairs[1], [i for _, i in opened]].astype(np.int64)),
             pa.array([None] * pairs.shape[1] + [k for k, _ in opened], pa.int64())], ["a", "b", "open"])
        key, head, first = keys[-1], heads[-1], False
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([int(head)]), pa.array([int(head)]), pa.array([int(key)])],
                                         ["a", "b", "open"])


def connect(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` of the graph with the edges ``(a, b)``.

    First each node ties its neighbours to the smallest of them.  Members of a
    large group have many neighbours in common, so few distinct edges are left.
    """
    stars = pairs.groupBy("b").agg(F.min("a").alias("key"), F.collect_set("a").alias("near")).select(
        F.explode(F.array_union("near", F.array("b"))).alias("node"), "key").distinct()
    return connected_components(stars)


def link_leaves(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` members, as far as they join groups of ``sets``."""
    sizes = np.array([len(s) for s in sets])
    points = np.stack([group_counts(s, POINT_GROUPS) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    group = np.arange(len(sets))
    marked = np.zeros(codes.max() + 1, np.int64)
    links = []
    for i in np.flatnonzero(left):
        bound = np.minimum(points[i], points).sum(axis=1)
        near = right & (group != group[i]) & (bound * (100 + percent) >= percent * (sizes[i] + sizes))
        if not near.any():
            continue
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], starts[:-1])
        marked[own] = 0
        for j in np.flatnonzero(near & (100 * common >= percent * (sizes[i] + sizes - common))):
            if group[j] != group[i]:
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return links


def _verify(words: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_groups(batches, ["group", "leaf_a", "leaf_b"]):
            sets = [shingle_set(t, words) for t in text_bytes(rows["text"])]
            # A doc_id that repeats may bring a text without words.
            full = np.array([len(s) > 0 for s in sets])
            ids, leaf, a, b = (rows[c].to_numpy()[full] for c in ("doc_id", "leaf", "leaf_a", "leaf_b"))
            links = link_leaves([s for s in sets if len(s)], leaf == a, leaf == b, percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([int(ids[i]) for i, _ in links]),
                                                  pa.array([int(ids[j]) for _, j in links])], ["a", "b"])
    return run


def _tree_links(space: Workspace, docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links ``(a, b)`` within the candidate groups ``(group, doc_id, n, box)``."""
    boxes = [f"c{i}" for i in range(BOX_GROUPS)]
    points = candidates.select("group", "doc_id", "n", *[F.get("box", F.lit(i)).alias(c) for i, c in enumerate(boxes)])
    placed = with_ordinal(points, ["group", "n", *boxes, "doc_id"])
    spans = placed.groupBy("group").agg(F.min("ordinal").alias("start"), F.count(F.lit(1)).alias("size"))
    per_leaf = F.least(F.greatest(F.ceil(F.sqrt("size")), F.lit(MIN_LEAF)), F.lit(MAX_LEAF))
    placed = space.save(placed.join(spans, "group").withColumn(
        "leaf", F.floor((F.col("ordinal") - F.col("start")) / per_leaf)), "leaves")
    leaves = placed.groupBy("group", "leaf").agg(F.min("n").alias("n"), *[F.max(c).alias(c) for c in boxes])
    a, b = leaves.alias("a"), leaves.alias("b")
    overlap = sum((F.least(f"a.{c}", f"b.{c}") for c in boxes), F.lit(0))
    possible = (F.col("a.group") == F.col("b.group")) & (F.col("a.leaf") <= F.col("b.leaf")) \
        & (overlap * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent)
    pairs = a.join(b, possible).select(F.col("a.group").alias("group"), F.col("a.leaf").alias("leaf_a"),
                                       F.col("b.leaf").alias("leaf_b"))
    sides = pairs.withColumn("leaf", F.explode(F.array_distinct(F.array("leaf_a", "leaf_b"))))
    keys = ["group", "leaf_a", "leaf_b"]
    seats = space.save(sides.join(placed.select("group", "leaf", "doc_id"), ["group", "leaf"]), "seats")
    space.drop("leaves")
    # Texts move by doc_id to the hash table of their seats, whatever the number of seats, and from there to the
    # comparisons.  They take less room than their shingles.
    dealt = docs.join(seats.hint("shuffle_hash"), "doc_id").select(*keys, "leaf", "doc_id", "text") \
        .repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(_verify(words, percent), "a long, b long")


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents link when the Jaccard similarity of their distinct ``words``-word
    shingles is at least ``percent`` %; ``component_id`` is the smallest doc_id
    reachable over links.  A null or wordless text has no shingles and no
    links.  Rows that repeat a doc_id are one node; a null doc_id links with
    nothing.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))
    with Workspace(docs.sparkSession, "near-copies") as space:
        turns = [f"signatures{t}" for t in range(TURNS)]
        profile = space.save(docs.mapInArrow(
            _profile(words, percent, common), "doc_id long, n_shingles long, content binary, box array<int>, "
            + ", ".join(f"{t} array<long>" for t in turns)), "profile")
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        found = []
        for t in turns:
            keyed = profile.where("doc_id is not null").select(F.explode(t).alias("key"), "doc_id")
            found.append(space.save(keyed.repartitionByRange(parts, "key", "doc_id").sortWithinPartitions("key", "doc_id")
                                    .mapInArrow(_runs, "a long, b long, open long"), f"runs-{t}"))
            # The turn's shuffle files go before the next turn.
            space.drop()
        runs = reduce(DataFrame.unionByName, found)
        sizes = space.save(profile.drop(*turns), "sizes")
        space.drop("profile")
        borders = runs.where("open is not null").select("open", "b")
        across = borders.join(borders.groupBy("open").agg(F.min("b").alias("a")), "open").where("a != b")
        shared = runs.where("open is null").select("a", "b").unionByName(across.select("a", "b")).distinct()
        groups = connect(shared).withColumnsRenamed({"node": "doc_id", "component": "group"})
        members = space.save(groups.join(sizes, "doc_id"), "members")
        # Equal sets link; one of each goes on.
        distinct = space.save(members.groupBy("group", "content").agg(
            F.min("doc_id").alias("a"), F.first("n_shingles").alias("n"), F.first("box").alias("box")), "distinct")
        copies = members.join(distinct.select("group", "content", "a"), ["group", "content"]).select("a", F.col("doc_id").alias("b")).where("a != b")
        several = distinct.groupBy("group").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
        candidates = distinct.join(several, "group").select("group", F.col("a").alias("doc_id"), "n", "box")
        links = space.save(_tree_links(space, docs, candidates, words, percent).unionByName(copies), "links")
        components = connect(links).withColumnRenamed("node", "doc_id")
        return space.save(sizes.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "result", keep=True)


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of smallest doc_id from each group of near copies, with all columns."""
    groups = near_copy_groups(docs, words, percent)
    copy = free_name(docs, "copy")
    copies = groups.where("component_id != doc_id").select(F.col("doc_id").alias(copy)).distinct()
    # Hashing the copies spares a sort of whole texts.
    return docs.join(copies.hint("shuffle_hash"), F.col("doc_id").cast("long") == F.col(copy), "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 90 % the same."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
