"""The language model's counts against brute force, and its classes against likelihood."""

import math
import random
from collections import Counter

import numpy as np

from loanflow.llm import language_model as lm
from loanflow.llm.common import fold_of


def test_rare_words_move_to_the_class_with_the_best_likelihood():
    order = np.random.default_rng(3)
    moves = order.integers(0, 500, (lm.SIDE, lm.SIDE)).astype(float)
    counts = order.integers(0, 4, (30, 2 * lm.SIDE))
    now = order.integers(0, lm.CLASSES, 30)
    into, out = moves.sum(axis=0), moves.sum(axis=1)

    def likelihood(word, k):
        before, after = counts[word, :lm.SIDE], counts[word, lm.SIDE:]
        return sum(b * math.log((moves[c, k] + 0.5) / (into[k] + 1)) + a * math.log((moves[k, c] + 0.5) / (out[k] + 1))
                   for c, (b, a) in enumerate(zip(before, after))) + (math.log(lm.CLASSES) if k == now[word] else 0)

    expected = [max(range(lm.CLASSES), key=lambda k: likelihood(w, k)) for w in range(30)]
    assert lm.best_classes(counts, now, lm.exchange_weights(moves)).tolist() == expected


def test_scores_follow_from_counts_and_neighbours(spark, monkeypatch):
    # Made-up sentences: rare names end alike, but each kind has its own neighbours.
    rng = random.Random(8)
    name = lambda kind: f"{kind}{rng.randrange(400)}xyz"
    texts = [" ".join(f"The {name('p')} eats {rng.choice(['a', 'one'])} {name('q')} ." for _ in range(12)) for _ in range(300)]
    texts += [None, "", " \x1c\x85 é"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = {r.doc_id for r in table.where(fold_of("doc_id", 7) == 2).collect()}
    tokens = [[w for w in "".join(c.lower() if c < "\x80" else c for c in t or "").replace("\t", " ").split(" ") if w] + [None]
              for t in texts]
    seen = Counter(w for i, own in enumerate(tokens) if i not in held for w in own)
    total = sum(seen.values())
    runs = []
    for sent in (lm.SENT_WORDS, 20):
        monkeypatch.setattr(lm, "SENT_WORDS", sent)
        monkeypatch.setattr(lm, "OWN_UNITS", 6)
        rows = {r.doc_id: r for r in lm.perplexity_scores(table).collect()}
        runs.append(rows)
        for i, own in enumerate(tokens):
            base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
            assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in seen for w in own), total)
            assert rows[i].held_out == (i in held) and math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    # Whether a word's class is sent or looked up changes nothing.
    assert all(math.isclose(runs[0][i].score, runs[1][i].score, rel_tol=1e-9) for i in runs[0])
    gains = [runs[0][i].score - runs[0][i].base_score for i in held if i < 300]
    assert sum(gains) / len(gains) > 20
