"""Approximate, sampling, linkage and model jobs against brute-force answers."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanflow.plans.lake import linkage, sketches

from . import intake_rules
from .conftest import table_folders


def _lake(folder):
    return pq.read_table(f"{folder}/loan_records.parquet").to_pylist()


def _state(v):
    if v is None:
        return None
    v = v.strip().upper()
    return v or None


def _school(v):
    if v is None:
        return None
    return v.rjust(8, "0") if v.isdigit() else v


def _footer(r):
    return r["school_name"] is not None and r["school_name"].strip().upper() == "TOTALS"


@pytest.mark.parametrize("folder", table_folders())
def test_distinct_schools_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for r in _lake(folder):
        s, k = _state(r["state_code"]), _school(r["ope_id"])
        if s and k:
            exact[s].add(k)
    got = {r.state_code: r.schools for r in sketches.approx_distinct_schools_by_state(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - len(v)) <= 0.05 * len(v) for s, v in exact.items())


@pytest.mark.parametrize("folder", table_folders())
def test_approx_percentiles_within_rank_error(spark, folder):
    values = defaultdict(list)
    for r in _lake(folder):
        if _footer(r):
            continue
        for p in ("subsidized", "unsubsidized", "parent_plus", "grad_plus"):
            v = r[f"{p}_loans_originated_amount"]
            if v is not None and v > 0:
                values[p].append(v)
    for row in sketches.approx_loan_amount_percentiles(spark, folder).collect():
        vs = sorted(values[row.program])
        n = len(vs)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in vs
            target = math.ceil(q * n)
            lo, hi = vs.index(got) + 1, n - vs[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", table_folders())
def test_heavy_hitters(spark, folder):
    counts = Counter(_state(r["state_code"]) for r in _lake(folder))
    counts.pop(None, None)
    total = sum(counts.values())
    got = {r.state_code: r.share for r in sketches.heavy_hitter_states(spark, folder).collect()}
    for s, n in counts.items():
        if n / total >= 0.05:
            assert abs(got[s] - n / total) <= 0.005
        if n / total < 0.04:
            assert s not in got


@pytest.mark.parametrize("folder", table_folders())
def test_sample_is_real_and_sized(spark, folder):
    per = defaultdict(Counter)
    for r in _lake(folder):
        s, k = _state(r["state_code"]), _school(r["ope_id"])
        if s and k:
            per[k][s] += 1
    main = {k: sorted(c.items(), key=lambda x: (-x[1], x[0]))[0][0] for k, c in per.items()}
    got = sketches.sample_schools_by_state(spark, folder).collect()
    assert all(main[r.ope_id] == r.state_code for r in got)
    assert len({r.ope_id for r in got}) == len(got)
    m = Counter(main.values())
    kept = Counter(r.state_code for r in got)
    for s, n in m.items():
        assert abs(kept[s] - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def _name(v):
    import re
    return None if v is None else re.sub(r"\s+", " ", v.strip()).upper()


@pytest.mark.parametrize("folder", table_folders())
def test_near_duplicates_precise_and_complete(spark, folder):
    names = {_name(r["school_name"]) for r in _lake(folder) if not _footer(r) and r["school_name"] is not None}
    grams = {n: {n[i:i + 3] for i in range(len(n) - 2)} for n in names if len(n) >= 3}
    by_gram = defaultdict(set)
    for n, g in grams.items():
        for x in g:
            by_gram[x].add(n)
    true_pairs = set()
    for n, g in grams.items():
        cands = Counter(m for x in g for m in by_gram[x] if m > n)
        for m, common in cands.items():
            if common / len(g | grams[m]) >= 0.8:
                true_pairs.add((n, m))
    got = {(r.name_a, r.name_b): r.similarity for r in linkage.near_duplicate_school_names(spark, folder).collect()}
    assert set(got) <= true_pairs
    assert set(got) == true_pairs
    for (a, b), s in got.items():
        assert abs(s - len(grams[a] & grams[b]) / len(grams[a] | grams[b])) < 1e-9


def test_rare_grams_leave_few_candidates(spark):
    # 400 made-up names that share one long ending, and one near copy.
    names = [f"{i * 7919 % 100003:05d}{i * 104729 % 99991:05d} STATE COLLEGE" for i in range(400)]
    copy = names[0] + "S"
    table = linkage.ordered_grams(spark.createDataFrame([(n,) for n in [*names, copy]], "name string"))
    pairs = {tuple(r) for r in linkage.candidate_pairs(table, 0.8).collect()}
    assert (names[0], copy) in pairs
    assert len(pairs) < 0.01 * 400 * 401 / 2


def test_names_that_end_alike_are_no_candidates(spark):
    # Made-up names of few syllables, so that the ending of every eighth is rarer than any of its other grams.
    stems = [np.base_repr(3 ** 10 + i * 7919 % 3 ** 10, 3)[1:] for i in range(1600)]
    names = [f"{stem} ZYQX" if i % 8 == 0 else stem for i, stem in enumerate(stems)]
    copy = names[0] + "X"
    table = linkage.ordered_grams(spark.createDataFrame([(n,) for n in [*names, copy]], "name string"))
    pairs = [r for r in linkage.candidate_pairs(table, 0.8).collect() if "Z" in r.name_a and "Z" in r.name_b]
    assert (names[0], copy) in {tuple(r) for r in pairs}
    assert len(pairs) < 0.1 * 200 * 201 / 2


@pytest.mark.parametrize("folder", table_folders())
def test_entities_are_connected_components(spark, folder):
    ids = set()
    for r in _lake(folder):
        if _footer(r):
            continue
        st = None if r["state_code"] is None else r["state_code"].strip().upper()
        ids.add((_school(r["ope_id"]), _name(r["school_name"]), None if r["zip_code"] is None else r["zip_code"][:5], st))
    ids = sorted(ids, key=repr)
    parent = list(range(len(ids)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    first = {}
    for i, (o, n, z, s) in enumerate(ids):
        keys = ([("o", o)] if o is not None else []) + ([("n", n, z, s)] if None not in (n, z, s) else [])
        for k in keys:
            if k in first:
                parent[find(i)] = find(first[k])
            else:
                first[k] = i
    groups = defaultdict(list)
    for i in range(len(ids)):
        groups[find(i)].append(ids[i])
    expected = {}
    for members in groups.values():
        entity = min((m[0] for m in members if m[0] is not None), default=None)
        for m in members:
            expected[m] = (entity, len(members))
    got = {(r.ope_id, r.name, r.zip5, r.state): (r.entity, r.group_size)
           for r in linkage.school_entity_resolution(spark, folder).collect()}
    assert got == expected


def test_identities_match_intake_rules_module():
    assert intake_rules.snake("Number of Loans") == "number_loans"


def test_components_on_a_long_chain(spark):
    from loanflow.plans.lake.linkage import connected_components
    n = 300
    edges = [(i, f"k{i}") for i in range(n)] + [(i + 1, f"k{i}") for i in range(n - 1)] + [(n + 5, "lonely")]
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert all(got[i] == 0 for i in range(n)) and got[n + 5] == n + 5
