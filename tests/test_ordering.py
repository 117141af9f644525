"""Global-order helpers against plain-Python sorting, with a hot key that
holds a third of the rows, NULL keys and many ranges."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.operators import ordering

SCHEMA = T.StructType(
    [T.StructField("g", T.StringType()), T.StructField("a", T.IntegerType()), T.StructField("id", T.LongType())]
)


@pytest.fixture(scope="module")
def rows():
    # Made-up rows: "hot" holds a third of them; keys and values repeat or are NULL.
    rng = random.Random(11)
    out = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else rng.choice([None, "k1", "k2", "k3", "k4", "k5"])
        a = None if rng.random() < 0.1 else rng.randint(0, 40)
        out.append((g, a, i))
    rng.shuffle(out)
    return out


@pytest.fixture
def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def group_key(g):
    return (g is not None, g or "")  # NULL first, as partition keys sort


def asc_nulls_last(a):
    return (a is None, a or 0)


def test_position_within_groups(df, rows):
    sorts = [ordering.asc("a", nulls_first=False), ordering.asc("id")]
    got = ordering.with_position(df, sorts, "pos", partition_by=["g"], num_ranges=9, total_name="n")
    actual = {r["id"]: (r["pos"], r["n"]) for r in got.collect()}
    want = {}
    by_group = {}
    for g, a, i in rows:
        by_group.setdefault(g, []).append((a, i))
    for g, members in by_group.items():
        members.sort(key=lambda m: (asc_nulls_last(m[0]), m[1]))
        for pos, (_, i) in enumerate(members, start=1):
            want[i] = (pos, len(members))
    assert actual == want


def test_global_position_descending(df, rows):
    sorts = [ordering.desc("a", nulls_first=True), ordering.asc("id")]
    got = ordering.with_position(df, sorts, "pos", num_ranges=13)
    actual = {r["id"]: r["pos"] for r in got.collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[2]))
    assert actual == {r[2]: pos for pos, r in enumerate(ordered, start=1)}


@pytest.mark.parametrize("direction", ["next", "previous"])
def test_neighbour_within_groups(df, rows, direction):
    sorts = [ordering.asc("a", nulls_first=False), ordering.asc("id")]
    got = ordering.with_neighbour(df, sorts, ["id"], "nb", direction=direction, partition_by=["g"], num_ranges=7)
    actual = {r["id"]: r["nb"]["id"] if r["nb"] is not None else None for r in got.select("id", "nb").collect()}
    want = {}
    ordered = sorted(rows, key=lambda r: (group_key(r[0]), asc_nulls_last(r[1]), r[2]))
    for k, (g, _, i) in enumerate(ordered):
        j = k + 1 if direction == "next" else k - 1
        same = 0 <= j < len(ordered) and ordered[j][0] == g
        want[i] = ordered[j][2] if same else None
    assert actual == want


def test_rows_find_their_neighbour_where_they_were_sorted(df):
    got = ordering.with_neighbour(df, [ordering.asc("id")], ["a"], "nb", num_ranges=7)
    plan = got._jdf.queryExecution().executedPlan().toString()
    # One window over one row per range, none over the rows.
    assert plan.count("Window [") == 1
    assert "SortMergeJoin" not in plan


def test_more_rows_give_more_ranges(spark, monkeypatch):
    assert [ordering.range_count(n) for n in (0, 1, ordering.ROWS_PER_RANGE + 1)] == [1, 1, 2]
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)
    for rows in (100, 5000):
        ranged = ordering.in_ranges(spark.range(rows), [ordering.desc("id")])
        sizes = [r["count"] for r in ranged.groupBy(ordering.RANGE).count().collect()]
        assert len(sizes) == rows // 100 and max(sizes) < 300


def test_the_input_is_evaluated_once(spark, df):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    counted = df.mapInPandas(count, SCHEMA)
    ordering.with_position(counted, [ordering.asc("id")], "pos", partition_by=["g"]).collect()
    assert seen.value == 3000


def test_ntile_from_position(spark):
    rows = [(total, pos) for total in range(1, 31) for pos in range(1, total + 1)]
    df = spark.createDataFrame(rows, "total long, pos long")
    got = df.select("total", "pos", ordering.ntile_from_position(F.col("pos"), F.col("total"), 4).alias("t"))
    for r in got.collect():
        q, rem = divmod(r["total"], 4)
        sizes = [q + 1] * rem + [q] * (4 - rem)
        edges, acc = [], 0
        for s in sizes:
            acc += s
            edges.append(acc)
        assert r["t"] == next(b for b, e in enumerate(edges, start=1) if r["pos"] <= e)
