"""Row numbers over a whole table in any sort order, and the rows found by them.

A global ``row_number`` window sorts the whole table in one task.  Here the rows
are dealt over range partitions of the sort order instead and sorted inside each.
A row's number is its place in its partition plus the rows of all partitions
before it, so the only thing that meets in one task is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

#: ``monotonically_increasing_id`` holds the partition above this bit and the place in it below.
_PARTITION_BIT = 33


def with_positions(df: DataFrame, order: Sequence[str | Column], out: str = "position",
                   total: str | None = None) -> DataFrame:
    """``df`` with ``out``: 1 for the first row in ``order``, 2 for the next, without gaps.

    ``order`` holds column names or sort expressions such as ``F.desc("price")``.
    Nulls come first in ascending order and last in descending order.  Rows that
    tie in ``order`` follow a hash of all their columns, which also spreads a value
    that many rows share over several partitions.  ``total`` names a column for the
    number of rows.  The numbered rows are written to the shared work folder once."""
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    keys = [F.col(f"`{c}`") if isinstance(c, str) else c for c in order] + [tie]
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(dealt.select("*", F.monotonically_increasing_id().alias("_place")), "positions")
    part = F.shiftright("_place", _PARTITION_BIT)
    # One row per partition.
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
                          F.sum("_size").over(Window.partitionBy()).alias("_total"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << _PARTITION_BIT) - 1))
    extra = [F.col("_total").alias(total)] if total else []
    return (rows.join(F.broadcast(starts), part == F.col("_part"))
            .select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + inside + 1).alias(out), *extra))


def slice_rows(df: DataFrame, order: Sequence[str | Column], start: int, stop: int | None = None,
               out: str = "position") -> DataFrame:
    """The rows at positions ``start`` up to, not including, ``stop``, counted from 0.

    Negative numbers count from the end, as in a Python slice: ``start=-5`` gives the
    last five rows.  ``out`` keeps the position counted from 0."""
    numbered = with_positions(df, order, out, "_rows").withColumn(out, F.col(out) - 1)

    def bound(at: int) -> Column:
        return F.lit(at) if at >= 0 else F.col("_rows") + at

    wanted = F.col(out) >= bound(start)
    if stop is not None:
        wanted = wanted & (F.col(out) < bound(stop))
    return numbered.where(wanted).drop("_rows")


def take_rows(df: DataFrame, order: Sequence[str | Column], positions: Sequence[int]) -> DataFrame:
    """The rows at the listed positions, counted from 0 and from the end where negative.

    ``place`` counts the list from 1, so sorting by it gives the order asked for; a
    position listed twice gives its row twice.  Positions outside the table give nothing."""
    asked = df.sparkSession.createDataFrame(list(enumerate(positions, 1)), "place int, _at long")
    numbered = with_positions(df, order, "_position", "_rows")
    at = F.when(F.col("_at") < 0, F.col("_at") + F.col("_rows")).otherwise(F.col("_at"))
    return numbered.join(F.broadcast(asked), F.col("_position") - 1 == at).select("place", *[F.col(f"`{c}`") for c in df.columns])


def evenly_spaced(df: DataFrame, order: Sequence[str | Column], steps: int, out: str = "step") -> DataFrame:
    """The ``steps + 1`` rows at evenly spaced places of the sort order, first and last included.

    Step k is the row by which at least k / steps of all rows have come, counted from the
    first row; it lies at position ceil(k * n / steps), and at 1 for k = 0.  With fewer rows
    than steps, one row stands for several steps."""
    numbered = with_positions(df, order, "_position", "_rows")
    # Row p is the answer for every k with p = ceil(k * n / steps); k = 0 belongs to the first row.
    first = F.when(F.col("_position") == 1, F.lit(0)).otherwise(
        F.floor((F.col("_position") - 1) * steps / F.col("_rows")) + 1)
    last = F.floor(F.col("_position") * steps / F.col("_rows"))
    return (numbered.select("*", first.alias("_first"), last.alias("_last")).where("_first <= _last")
            .select(F.explode(F.sequence(F.col("_first").cast("int"), F.col("_last").cast("int"))).alias(out),
                    F.col("_position").alias("position"), *[F.col(f"`{c}`") for c in df.columns]))
