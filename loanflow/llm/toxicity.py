"""Toxicity: which of two dictionaries shortens a window of text more.

One compression dictionary is trained on toxic text and one on ordinary text.
A window that the toxic dictionary shortens more than the ordinary one looks
like toxic text.  Each word gives two windows, both spelled out in codes so that
a short word is long enough to compress.  One holds the word's overlapping
character n-grams: a word that only shares its stem with known ones still matches
in part.  The other stands for the word as a whole: it tells apart words made of
the same syllables.  A document's score follows from its windows of largest
difference.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold_of, mix, slices, text_bytes, word_hashes
from .labelled import FOLDS, class_weights, fit_once, labelled_sample, logistic, probability

#: Lengths of the n-grams in bytes.
GRAMS = (4, 6)
DICTIONARY_BYTES = 100_000
#: Distinct words whose difference a worker remembers; others are compressed each time.
REMEMBERED_WORDS = 400_000
#: Log-likelihood ratio above which an n-gram counts as toxic; chance passes it about once in a million.
LEAST_EVIDENCE = 18.0
#: How many times likelier than ordinary a toxic document must be to hold such an n-gram.
LEAST_ODDS = 3.0
# A-Z in lower case; ASCII marks, digits and controls part words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes) -> set[bytes]:
    return set(text.translate(_WORDS).split())


def grams_of(word: bytes) -> list[bytes]:
    framed = b"^" + word + b"$"
    return [framed[i:i + n] for n in GRAMS for i in range(max(1, len(framed) - n + 1))]


def spelled(grams: Iterable[bytes]) -> bytes:
    """The n-grams as eight-byte codes: equal n-grams compress against each other, others not at all."""
    return b"".join(map(xxhash.xxh3_64_digest, grams))


def whole(word: bytes) -> bytes:
    """The word as one code of 32 bytes, which compresses against the same word only."""
    return b"".join(xxhash.xxh3_64_digest(word, seed) for seed in range(1, 5))


def unlike(documents: list[set[bytes]]) -> list[int]:
    """Positions of documents that are not near copies of earlier ones.

    A near copy shares one of three bands, each of eight minima over the hashes
    of the long words, or of all words if few are long.
    """
    seen: set[tuple[int, ...]] = set()
    kept = []
    for i, words in enumerate(documents):
        long = [w for w in words if len(w) >= 8]
        hashes = word_hashes(long if len(long) >= 8 else list(words))
        if len(hashes):
            bands = {tuple(int(mix(hashes + np.uint64(8 * b + k)).min()) for k in range(8)) for b in range(3)}
            if not bands & seen:
                kept.append(i)
            seen |= bands
    return kept


def train_dictionaries(labels: np.ndarray, texts: list[bytes]) -> tuple[bytes, bytes]:
    """Toxic and ordinary text, as dictionaries of at most ``DICTIONARY_BYTES`` each.

    Toxic documents are mostly ordinary words, so the toxic text keeps of each
    word only the n-grams whose documents are toxic far more often than chance
    allows (a log-likelihood ratio); near copies count once.  Frequent words come
    last, where matches cost least.
    """
    documents = [words_of(t) for t in texts]
    kept = unlike(documents)
    totals = np.bincount(labels[kept], minlength=2)
    words, grams = (Counter(), Counter()), (Counter(), Counter())
    for i in kept:
        words[labels[i]].update(documents[i])
        grams[labels[i]].update({g for w in documents[i] for g in grams_of(w)})
    share = totals[1] / max(totals.sum(), 1)

    def telling(toxic: int, ordinary: int) -> bool:
        if toxic <= share * (toxic + ordinary) or not toxic:
            return False
        ratio = toxic * np.log(toxic / (toxic + ordinary) / share)
        ratio += ordinary * np.log(ordinary / (toxic + ordinary) / (1 - share)) if ordinary else 0
        return 2 * ratio > LEAST_EVIDENCE and toxic > LEAST_ODDS * ordinary * share / (1 - share)

    known = {g for g in grams[1] if telling(grams[1][g], grams[0][g])}
    named = {w for w in words[1] if telling(words[1][w], words[0][w])}
    toxic = sorted((w for w in words[1] if w in named or known.intersection(grams_of(w))), key=lambda w: (words[1][w], w))
    ordinary = sorted((w for w in words[0] if not known.intersection(grams_of(w))), key=lambda w: (words[0][w], w))
    return (b"".join(spelled(g for g in grams_of(w) if g in known) + (whole(w) if w in named else b"")
                     for w in toxic)[-DICTIONARY_BYTES:],
            b"".join(spelled(grams_of(w)) for w in ordinary)[-DICTIONARY_BYTES:])


class Differences:
    """Bytes that the toxic dictionary saves over the ordinary one, in the better of a word's two windows."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self._compress = []
        for content in dictionaries:
            params = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=256, dict_size=len(content), write_content_size=False, write_dict_id=False)
            made = zstandard.ZstdCompressionDict(content or bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            made.precompute_compress(compression_params=params)
            self._compress.append(zstandard.ZstdCompressor(dict_data=made, compression_params=params).compress)
        self._known: dict[bytes, int] = {}

    def __call__(self, word: bytes) -> int:
        if word in self._known:
            return self._known[word]
        toxic, ordinary = self._compress
        most = max(len(ordinary(w)) - len(toxic(w)) for w in (spelled(grams_of(word)), whole(word)))
        if len(self._known) < REMEMBERED_WORDS:
            self._known[word] = most
        return most


def margins(text: bytes, difference: Differences) -> list[float]:
    """How far the text leans to the toxic dictionary: its most telling window, all of them, and their share."""
    differences = np.array([d for d in map(difference, words_of(text))] or [0])
    leaning = differences[differences > 0]
    return [float(leaning.max(initial=0)) / 10, float(np.log1p(len(leaning))),
            float(np.log1p(200 * len(leaning) / (20 + len(differences))))]


def _fit(counts: dict[int, int]):
    def fit(labels: np.ndarray, texts: list[bytes]) -> bytes:
        if len(set(labels.tolist())) < 2:
            # Without any label a text counts as ordinary.
            share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 2)
            return pickle.dumps(((b"", b""), np.array([0.0, 0.0, 0.0, np.log(share / (1 - share))])))
        # Thresholds come from documents that the dictionaries were not trained on.
        half = np.arange(len(texts)) % 2
        found = np.zeros((len(texts), 3))
        for part in (0, 1):
            seen = np.flatnonzero(half != part)
            difference = Differences(train_dictionaries(labels[seen], [texts[i] for i in seen]))
            for i in np.flatnonzero(half == part):
                found[i] = margins(texts[i], difference)
        return pickle.dumps((train_dictionaries(labels, texts),
                             logistic(found, labels, class_weights(labels, counts))))
    return fit


_models: dict[int, tuple] = {}


def probabilities(model: bytes, texts: list[bytes]) -> np.ndarray:
    key = hash(model)
    if key not in _models:  # a worker keeps the words it has compressed from task to task
        dictionaries, line = pickle.loads(model)
        _models.clear()
        _models[key] = Differences(dictionaries), line
    difference, line = _models[key]
    return probability(np.array([margins(t, difference) for t in texts]), line)


def fit_model(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> bytes:
    """Dictionaries and thresholds, learned from a bounded sample of ``labels`` outside the held-out fold."""
    sample, counts = labelled_sample(docs, labels, label)
    return fit_once(sample, _fit(counts))


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability that ``label`` is 1.  Null and empty texts have
    no windows and get the score of a text without any difference; without
    labels of both classes, every text gets the labels' share.  Other columns
    are ignored.
    """
    model = fit_model(docs, labels, label)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(probabilities(model, text_bytes(part.column(1))))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", (fold_of("doc_id", FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` scored below ``threshold``, with all their columns."""
    model = fit_model(docs, labels, label)
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(probabilities(model, text_bytes(part.column(at))) < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/labels.parquet"))
