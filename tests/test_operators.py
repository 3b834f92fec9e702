"""The distributed operators against brute force, on skewed rows the test builds:
one group holds a third of all rows."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from loanflow.operators.aggregates import top_k_per_group
from loanflow.operators.ordinals import with_ordinal, with_prior_max, with_running_weight


def _skewed(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(40)}"
        rows.append((group, i, rng.randrange(1000), rng.randrange(1, 5)))
    return rows


def test_ordinal_is_dense_and_ordered(spark):
    rows = _skewed()
    df = spark.createDataFrame(rows, "grp string, id long, value long, weight long")
    got = {r.id: r.ordinal for r in with_ordinal(df, [F.col("value"), F.col("id")], num_partitions=7).collect()}
    expected = {id_: n for n, (_, id_) in enumerate(sorted((v, i) for _, i, v, _ in rows))}
    assert got == expected


def test_running_weight_and_prior_max(spark):
    rows = _skewed()
    df = spark.createDataFrame(rows, "grp string, id long, value long, weight long")
    got = {(r.grp, r.id): (r.before, r.through)
           for r in with_running_weight(df, ["grp"], "id", "weight", num_partitions=5).collect()}
    running = defaultdict(int)
    for grp, id_, _, w in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(grp, id_)] == (running[grp], running[grp] + w)
        running[grp] += w
    prior = {(r.grp, r.id): r.prior_max for r in with_prior_max(df, ["grp"], "id", "value", num_partitions=6).collect()}
    best = {}
    for grp, id_, v, _ in sorted(rows, key=lambda r: (r[0], r[1])):
        assert prior[(grp, id_)] == best.get(grp)
        best[grp] = v if grp not in best else max(best[grp], v)


def test_salted_top_k_is_exact(spark):
    rows = _skewed()
    df = spark.createDataFrame(rows, "grp string, id long, value long, weight long").withColumn("key", F.col("id").cast("string"))
    got = {(r.grp, r.rank): r.key for r in
           top_k_per_group(df, ["grp"], [F.col("value").desc(), F.col("key").asc()], 10, "key", salt_buckets=8).collect()}
    by_group = defaultdict(list)
    for grp, id_, v, _ in rows:
        by_group[grp].append((-v, str(id_)))
    expected = {(g, k + 1): key for g, items in by_group.items() for k, (_, key) in enumerate(sorted(items)[:10])}
    assert got == expected
