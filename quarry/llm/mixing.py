"""Interleaves sources so that every stretch of the mix holds them at their target weights."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import numbered

#: Slots after which the schedule repeats; weights are rounded to this resolution.
PERIOD = 10_000


def whole_shares(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """``weights`` as whole numbers of at least 1 that add up to ``period``.

    Each share lies within 1 of its exact value, unless very small weights had to be raised to 1."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources do not fit a period of {period} slots")
    total = float(sum(weights.values()))
    if total <= 0 or any(not w > 0 for w in weights.values()):
        raise ValueError("target weights must be positive")
    names = sorted(weights, key=str)
    exact = [weights[s] / total * period for s in names]
    shares = [max(1, int(x)) for x in exact]
    missing = period - sum(shares)
    step = 1 if missing > 0 else -1
    # The source that is furthest from its exact share moves next.
    off = [(step * (n - x), i) for i, (n, x) in enumerate(zip(shares, exact)) if step > 0 or n > 1]
    heapq.heapify(off)
    for _ in range(abs(missing)):
        distance, i = heapq.heappop(off)
        shares[i] += step
        if step > 0 or shares[i] > 1:
            heapq.heappush(off, (distance + 1, i))
    return dict(zip(names, shares))


def fair_slots(shares: Mapping[str | None, int]) -> list[tuple[str | None, int, int]]:
    """(source, block, slot) for one period of the proportionate-fair schedule.

    Block j of a source with share a of a period P is released at slot floor(j P / a) and
    due by ceil((j + 1) P / a).  Each slot goes to the released block that is due first.
    All blocks meet their windows, so at every slot each source is less than one block
    away from its target."""
    period = sum(shares.values())
    names = sorted(shares, key=str)
    waiting = [(0, i, 0) for i in range(len(names))]
    due: list[tuple[int, int, int]] = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i, j = heapq.heappop(waiting)
            heapq.heappush(due, (-(-(j + 1) * period // shares[names[i]]), i, j))
        _, i, j = heapq.heappop(due)
        slots.append((names[i], j, slot))
        if j + 1 < shares[names[i]]:
            heapq.heappush(waiting, ((j + 1) * period // shares[names[i]], i, j + 1))
    return slots


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.7) -> dict[str | None, float]:
    """Target weights between equal shares (exponent 0) and the corpus's own (exponent 1)."""
    counts = docs.groupBy(F.col(f"`{source_col}`").alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["s"]: float(r["n"]) ** exponent for r in counts}


def mixed(docs: DataFrame, weights: Mapping[str | None, float], order: list[str], source_col: str = "source",
          block_rows: int = 32, period: int = PERIOD) -> DataFrame:
    """``docs`` with its place in the mix: ``mix_block``, ``mix_slot`` and ``mix_offset``.

    Each source is cut into blocks of ``block_rows`` rows.  Sorted by slot, the blocks hold
    every source within one block of its target weight, for as long as all sources last.  The
    weights are rounded to whole slots of a period, which can add up to one block in each period.
    When a source ends, its slots stay empty and the others go on in the same proportions,
    so no row is dropped or repeated.

    The schedule repeats after ``period`` slots.  Only this one period is computed on the
    driver and broadcast (``period`` rows); a row's slot follows from its number within its
    source.  ``order`` lists the columns that number a source's rows; rows equal in all of
    them may swap places.  Null is a source like any other.  Sources without a weight
    raise an error.  An empty table gives an empty result.  Columns of ``docs`` with the names
    of the three new ones are replaced."""
    spark = docs.sparkSession
    docs = docs.drop("mix_block", "mix_slot", "mix_offset")
    shares = whole_shares(weights, period) if weights else {}
    cycle = F.broadcast(spark.createDataFrame(
        [(s, shares[s], j, slot) for s, j, slot in fair_slots(shares)], "_s string, _share long, _j long, _slot long"))
    sizes = F.broadcast(spark.createDataFrame(list(shares.items()), "_name string, _per_period long"))
    rows = numbered(docs.withColumn("_source", F.col(f"`{source_col}`").cast("string")), ["_source"], order, "_row")
    known = rows.join(sizes, F.col("_source").eqNullSafe(F.col("_name")), "left").withColumn(
        "_per_period", F.when(F.col("_per_period").isNull(), F.raise_error(F.lit("a source has no target weight")).cast("long"))
        .otherwise(F.col("_per_period")))
    blocks = known.withColumn("mix_block", F.floor(F.col("_row") / block_rows))
    placed = blocks.join(cycle, F.col("_source").eqNullSafe(F.col("_s"))
                         & (F.pmod(F.col("mix_block"), F.col("_per_period")) == F.col("_j")))
    slot = F.floor(F.col("mix_block") / F.col("_per_period")) * period + F.col("_slot")
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns], "mix_block", slot.alias("mix_slot"),
                         F.pmod(F.col("_row"), F.lit(block_rows)).cast("int").alias("mix_offset"))


def in_mix_order(mix: DataFrame) -> DataFrame:
    """The mix as rows whose files, read in order, follow the schedule."""
    return mix.repartitionByRange("mix_slot", "mix_offset").sortWithinPartitions("mix_slot", "mix_offset")
