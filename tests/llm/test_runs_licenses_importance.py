"""Periodic runs, licence texts and importance resampling against brute force, on small invented texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from loanflow.llm import importance, license_scan, periodic_runs
from loanflow.llm.license_texts import NOTICES, PHRASES

SCHEMA = "doc_id long, text string, n_words long, runs int, rank string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, an empty text, repeated rows, a repeated id, a very long text, and columns with clashing names."""
    rng = random.Random(7)
    texts = [(i, " ".join(rng.choices("red green blue Ölfass x1 GREEN of the".split(), k=rng.randint(1, 60)))) for i in range(120)]
    texts += [(200, None), (201, ""), (202, " \n"), (203, "a b " * 40_000), (5, texts[5][1]), (6, "another text " * 12), (None, "a b " * 30)]
    return spark.createDataFrame([(i, t, 0, 0, "") for i, t in texts], SCHEMA)


def brute_runs(words):
    """All runs by comparing the words with themselves at every period."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > i and end - i + period >= max(6, 4 * period):
                found.setdefault((i, end - i + period), period)
            i = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period():
    rng = random.Random(1)
    for _ in range(500):
        texts = []
        for _ in range(rng.randint(1, 6)):
            words = rng.choices(range(rng.choice([1, 2, 3, 30])), k=rng.randint(0, 70))
            start, period = rng.randint(0, len(words)), rng.randint(1, 20)
            texts.append(np.array(words[:start] + [words[start + i % min(period, len(words) - start)]
                                                   for i in range(len(words) - start)], np.int64))
        for words, runs in zip(texts, periodic_runs.runs_of_texts(texts)):
            assert brute_runs(words.tolist()) == [tuple(r) for r in runs.tolist()]


def test_runs_of_odd_rows(spark, docs):
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[203].runs] == [(0, 80_000, 2)] and found[203].collapsed == "a b"
    assert [tuple(r) for r in found[None].runs] == [(0, 60, 2)]
    assert all(found[i].runs == [] and found[i].collapsed == "" and found[i].n_words == 0 for i in (200, 201, 202))
    assert periodic_runs.periodic_runs(docs).count() == docs.count()
    summary = {r.doc_id: r for r in periodic_runs.run_summary(periodic_runs.periodic_runs(docs)).collect()}
    assert (summary[203].length, summary[203].period, summary[203].exponent_milli) == (80_000, 2, 40_000_000)
    assert summary[203].runs_sha256 == hashlib.sha256(b"0,80000,2\n").hexdigest()
    assert summary[200].n_runs == 0 and summary[200].start is None and summary[200].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_matching_statistics_and_phrases_equal_brute_force():
    rng = random.Random(3)
    phrases = {"a b": "x", "b c a": "y", "c c": "z"}
    for _ in range(200):
        notices = [("n", " ".join(rng.choices("abcd", k=rng.randint(1, 14)))) for _ in range(3)]
        automaton = license_scan.NoticeAutomaton(notices, phrases)
        known = {tuple(s[i:j]) for s in [t.split() for t in [n for _, n in notices] + list(phrases)]
                 for i in range(len(s)) for j in range(i, len(s) + 1)}
        words = rng.choices("abcde", k=30)
        numbers = automaton.word_numbers(" ".join(words).encode())
        if all(numbers):
            for end, (_, length) in enumerate(automaton.statistics(numbers.tolist()), 1):
                assert length == max(k for k in range(end + 1) if tuple(words[end - k:end]) in known)
        assert automaton.scan(numbers)[0] == sorted(
            (i, label) for p, label in phrases.items() for i in range(30) if words[i:i + len(p.split())] == p.split())


def test_whole_and_changed_notices_are_found_and_other_texts_are_not(spark):
    filled = NOTICES[10][1].replace("any person", "any natural or legal person").replace("sublicense", "license")
    texts = [f"Some words. {text} More words." for _, text in NOTICES] + [
        filled, "This file may be used under the terms of the agreement, with or without fee, in all copies.", None, "mit\nLICENSE cc-by"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan.license_spans(table).collect()}
    n = len(NOTICES)
    assert all([s.label for s in rows[i].spans] == [label] for i, (label, _) in enumerate(NOTICES))
    assert [s.label for s in rows[n].spans] == ["mit"] and 0.8 <= rows[n].spans[0].share < 1
    assert rows[n + 1].spans == [] and rows[n + 2].n_words == 0
    assert [tuple(p) for p in rows[n + 3].phrases] == [(0, "mit"), (2, "cc-by")]
    summary = {r.doc_id: r for r in license_scan.license_summary(license_scan.license_spans(table)).collect()}
    assert (summary[n + 3].n_base, summary[n + 3].first_word, summary[n + 3].last_word, summary[n + 3].labels) == (2, 0, 2, "cc-by,mit")
    assert summary[n + 2].score == 0 and summary[n + 2].first_word is None and set(PHRASES.values()) >= {"mit", "cc-by"}
    assert license_scan.license_spans(table.limit(0)).count() == 0


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _runs(text, longest):
    words = _words(text)
    return [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_sorting_all_scores(spark, docs, longest):
    target = spark.createDataFrame([("blue blue Ölfass",), (None,)], "text string")
    found = importance.resample(docs, target, percent=30, longest=longest, buckets=50).collect()
    bucket = lambda run: crc32(run) % 50
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    corpus, wanted = (Counter(bucket(f) for t in some for f in _runs(t, longest))
                      for some in ([t for _, t in texts], ["blue blue Ölfass"]))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50)))) for b in range(50)]
    rows = []
    for i, text in texts:
        weight = sum(gain[bucket(f)] for f in _runs(text, longest))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(_words(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [(r.doc_id, r.weight, r.score) for r in drawn] == [(i, w, s) for i, _, w, s in able[:30 * len(able) // 100]]
    assert [r["rank"] for r in drawn] == list(range(1, len(drawn) + 1)) and len(found) == len(rows)


def test_cutoff_among_ties_and_nothing_to_draw(spark, docs):
    keys = [(s % 7, s % 50) for s in range(400)]
    table = spark.createDataFrame(keys, "score long, doc_id long").repartition(5)
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    for place in (1, 2, 199, 400):
        assert importance.cutoff_key(table, place) == ordered[place - 1]
    target = docs.limit(0)
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs.where("doc_id < 5"), target, percent=1).where("rank is not null").count() == 0
