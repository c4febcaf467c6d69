"""Row numbers, slices and listed positions equal those of a sorted pandas table."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.positions import evenly_spaced, slice_rows, take_rows, with_positions


@pytest.fixture(scope="module")
def table(spark):
    # A third of all rows share one price, some have none.
    dice = random.Random(3)
    rows = [(i, dice.choice([7.0, dice.randint(1, 50) / 2, dice.randint(1, 50) / 2]) if i % 17 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, price double").repartition(13)
    return df, df.toPandas().sort_values(["price", "id"], na_position="first").reset_index(drop=True)


def test_positions_with_ties_and_nulls(table):
    df, want = table
    got = with_positions(df, ["price", "id"], "at", "n").toPandas().sort_values("at")
    assert list(got["at"]) == list(range(1, 2001)) and set(got["n"]) == {2000}
    assert list(got["id"]) == list(want["id"])


def test_descending_order_and_open_ties(table):
    df, _ = table
    got = with_positions(df, [F.desc("price")]).toPandas().sort_values("position")
    assert sorted(got["position"]) == list(range(1, 2001))
    assert list(got["price"].dropna()) == sorted(got["price"].dropna(), reverse=True)


@pytest.mark.parametrize("start,stop", [(1000, 1010), (-5, None), (0, 3), (-8, -2), (1995, 5000), (10, 10)])
def test_slices(table, start, stop):
    df, want = table
    got = slice_rows(df, ["price", "id"], start, stop).toPandas().sort_values("position")
    assert list(got["id"]) == list(want["id"][start:stop])
    assert list(got["position"]) == list(want.index[start:stop])


def test_listed_positions(table):
    df, want = table
    asked = [4, 3, 1, -1, 4]
    got = take_rows(df, ["price", "id"], [*asked, 2000]).toPandas().sort_values("place")
    assert list(got["id"]) == [want["id"].iloc[p] for p in asked]


@pytest.mark.parametrize("rows,steps", [(2000, 7), (3, 10), (1, 4), (0, 4)])
def test_evenly_spaced(spark, rows, steps):
    got = {r.step: r.position for r in evenly_spaced(spark.range(rows), ["id"], steps).collect()}
    assert got == ({k: max(1, -(-k * rows // steps)) for k in range(steps + 1)} if rows else {})


def test_no_task_sorts_the_whole_table(spark, table):
    df, _ = table
    rows = with_positions(df.repartition(8), ["price"])
    assert rows._jdf.queryExecution().toString().count("Exchange SinglePartition") <= 2  # the counts per partition


def test_a_shared_value_is_dealt_over_partitions(spark):
    import quarry.operators.positions as positions
    seen = []
    stored = positions.stored
    positions.stored = lambda df, name: seen.append(stored(df, name)) or seen[-1]
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        with_positions(spark.range(8000).select("id", F.lit(1).alias("same")), ["same"])
    finally:
        positions.stored = stored
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in seen[0].groupBy(F.shiftright("_place", 33)).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2000
