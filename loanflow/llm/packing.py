"""Packing token sequences: shortest-pack-first over the histogram of lengths.

Documents are tokenized once and cut into pieces of at most one sequence.  Only
the histogram of piece lengths, one count per possible length, decides which
lengths share a sequence: lengths are placed longest first, each into the
emptiest pattern that still takes it, and a pattern stands for as many
sequences as its count says.  Pieces then take their places in the patterns by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import LOWER, Workspace, slices

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Words whose ids a worker remembers before it forgets those not used lately; twice as many at most.
REMEMBERED_WORDS = 400_000
#: Pieces of one length that are ranked together in a task, on average at most.
RANKED_TOGETHER = 10_000


#: A mark behind a letter or digit.
_MARK_BEHIND_WORD = re.compile(r"[!-/:-@\[-`{-~](?<=[^\W_].)")


def parts(text: str) -> list[str]:
    """The text in parts that are tokenized by themselves: words in lower case, and the marks behind them.

    Two kinds of texts are only cut at spaces: those with combining characters, which may
    join a small letter but not its capital (a capital i with a dot has one in lower case),
    and those that may hold a special token.
    """
    data = text.encode()
    # The first two bytes start the combining characters, and no other character has them.
    if not any(mark in data for mark in (b"\xcc", b"\xcd", b"\xc4\xb0", b"<|")):
        text = _MARK_BEHIND_WORD.sub(r" \g<0>", data.translate(LOWER).decode())
    return text.replace("\n", " ").split(" ")


#: Words that normalizing leaves as they are and no rule cuts: small letters of Latin-1.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
#: Byte-level models write each byte as a printable character; of the bytes in such words these differ from Latin-1.
_PRINTABLE = {byte: 162 + byte for byte in range(128, 161)} | {173: 323}


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenized once as long as it is remembered.

    For byte-level tokenizers that ignore case, drop white space and never join words across it,
    or words with marks, a text's ids are those of its parts, one after another.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {"": b""}
        self._before: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        words = [parts(t) for t in texts]
        known, before = self._known, self._before
        missing = [w for w in set().union(*words) if w not in known]
        new = [w for w in missing if w not in before]
        known.update((w, before[w]) for w in missing if w in before)
        # Plain words go straight to the model, which takes a third of the time.
        tokenize, plain, pack = self._model.tokenize, _PLAIN_WORD.fullmatch, struct.pack
        other = []
        for w in new:
            if plain(w):
                ids = [t.id for t in tokenize(w if w.isascii() else w.encode().decode("latin-1").translate(_PRINTABLE))]
                known[w] = pack(f"<{len(ids)}I", *ids)
            else:
                other.append(w)
        encoded = self._tokenizer.encode_batch_fast(other, add_special_tokens=False) if other else []
        known.update((w, pack(f"<{len(e.ids)}I", *e.ids)) for w, e in zip(other, encoded))
        ids = [b"".join(map(known.__getitem__, w)) for w in words]
        if len(known) > REMEMBERED_WORDS:  # words that aren't used again are forgotten the next time
            self._before, self._known = known, {"": b""}
        return ids


_tokenizers: dict[str, WordTokenizer] = {}


def _cut(path: str, size: int, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in _tokenizers:  # kept by a worker from task to task
            _tokenizers[path] = WordTokenizer(path)
        end = np.array([end_id], "<u4").tobytes()
        for part in slices(batches):
            rows = []
            ids = _tokenizers[path].ids([t or "" for t in part.column(1).to_pylist()])
            for doc, own in zip(part.column(0).to_pylist(), ids):
                own += end
                total = len(own) // 4
                for start in range(0, total, size):
                    piece = own[4 * start:4 * (start + size)]
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """``(count, lengths)`` patterns that hold every length as often as ``histogram`` has it."""
    by_space: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    roomiest = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while roomiest and not by_space[roomiest]:
                roomiest -= 1
            if roomiest < length:
                count, pattern, space = left, [], size
            else:
                count, pattern = by_space[roomiest].pop()
                space = roomiest
            used = min(count, left)
            if count > used:
                by_space[space].append((count - used, pattern))
            by_space[space - length].append((used, [*pattern, length]))
            roomiest = max(roomiest, space - length)
            left -= used
    return [p for packs in by_space.values() for p in packs]


def _slots(patterns: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length the places it has: first rank, first sequence and offset, by rank."""
    ranks: dict[int, int] = defaultdict(int)
    slots = defaultdict(list)
    sequence = 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            slots[length].append((ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return {k: np.array(v, np.int64).T for k, v in slots.items()}


def _place(slots: dict[int, np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            ranks = batch.column(5).to_numpy()
            sequence, offset = np.zeros_like(ranks), np.zeros_like(ranks)
            for length in np.unique(lengths):
                mine = lengths == length
                first, base, start = slots[int(length)]
                at = np.searchsorted(first, ranks[mine], side="right") - 1
                sequence[mine] = base[at] + ranks[mine] - first[at]
                offset[mine] = start[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document with its place in a sequence of ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document
    is its token ids and ``end_id``; a null text has only that.  Pieces are
    told apart by ``doc_id`` and ``start``; rows that repeat a doc_id are
    packed each.  ``tokenizer`` is the path of a tokenizer file that ignores case
    and drops white space, readable by every worker.
    """
    with Workspace(docs.sparkSession, "packing") as space:
        pieces = space.save(docs.select(F.col("doc_id").cast("long"), "text")
                            .mapInArrow(_cut(tokenizer, size, end_id), PIECE_SCHEMA), "pieces", keep=True)
    # One count for each length: never more than ``size`` rows.
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    lots = 1 + sum(histogram.values()) // RANKED_TOGETHER
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "start"), F.lit(lots)))
    sizes = dealt.groupBy("length", "lot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "lot").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = dealt.withColumn("own", F.row_number().over(own) - 1).join(offsets, ["length", "lot"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("own") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(_place(_slots(pack_lengths(histogram, size))),
                             f"{PIECE_SCHEMA}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
