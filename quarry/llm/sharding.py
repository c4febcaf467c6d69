"""Balanced sharding: groups that belong together go, largest first, to the least-loaded shard."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import numbered, stored, text_of

#: Group sizes keep this many leading bits; sizes below 2 ** SIZE_BITS are exact.
SIZE_BITS = 12

#: Blocks of a given order that are sorted together.
ORDER_BLOCKS = 10_000


def size_class(size: Column) -> Column:
    """``size`` rounded down to its ``SIZE_BITS`` leading bits."""
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0.0), F.floor(F.log2(size.cast("double"))) - (SIZE_BITS - 1)))
    return (F.floor(size / step) * step).cast("long")


def spread_equal(loads: list[float], size: float, count: int) -> list[int]:
    """How many of ``count`` items of equal ``size`` each shard gets when they go one by
    one to the least-loaded shard.  ``loads`` is updated.

    The items that keep every shard below a common level are placed at once; the last
    few go through a heap."""
    def below(level: float) -> list[int]:
        return [max(0, -int((load - level) // size)) if load < level else 0 for load in loads]

    low, high = min(loads), max(loads) + size * (count + 1)
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(below(middle)) <= count else (low, middle)
    got = below(low) if sum(below(low)) <= count else [0] * len(loads)
    heap = [(load + n * size, shard) for shard, (load, n) in enumerate(zip(loads, got))]
    heapq.heapify(heap)
    for _ in range(count - sum(got)):
        load, shard = heap[0]
        got[shard] += 1
        heapq.heapreplace(heap, (load + size, shard))
    for load, shard in heap:
        loads[shard] = load
    return got


def shard_by_size(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", order: Sequence[str] = ()) -> DataFrame:
    """Deals all rows over ``shards`` shards of nearly equal bytes; equal texts stay together.

    Longest-processing-time scheduling: groups of equal texts, sorted by their total
    size, go to the least-loaded shard.  Spark counts the groups of each size class (at
    most 2 ** (SIZE_BITS - 1) classes per power of two, whatever the number of rows).
    Only these counts reach the driver, which schedules whole classes through a heap.
    Spark then numbers the groups of each class and reads off their shards.

    Returns ``id, size, text_crc32, law, shard, slot, grown_shard``: ``size`` is the
    text's UTF-8 bytes plus 1 (null: 1), ``law`` is ``bytes``, ``slot`` numbers a shard's
    rows from 0 without gaps, and ``grown_shard`` is null, since a further shard would
    mean a new schedule.  Null and empty texts are one group.  A group larger than a
    shard's share fills its shard alone.  An empty table gives an empty result.

    With ``order``, the slots of a shard follow these columns.  The first one numbers small
    blocks of rows from 0, so that ``ORDER_BLOCKS`` of them fit a task."""
    spark = docs.sparkSession
    text = text_of(text_col)
    places = [f"_place{i}" for i in range(len(order))]
    rows = stored(docs.select(*[F.col(f"`{c}`").alias(p) for c, p in zip(order, places)], F.col(f"`{id_col}`").alias("_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("_group")), "shard-rows")
    groups = stored(rows.groupBy("_group").agg(F.sum("size").alias("_bytes"))
                    .withColumn("_class", size_class(F.col("_bytes"))), "shard-groups")
    classes = groups.groupBy("_class").agg(F.count(F.lit(1)).alias("n"), F.sum("_bytes").alias("bytes")).collect()
    loads, ends = [0.0] * shards, []
    for c in sorted(classes, key=lambda c: -c["_class"]):
        total, cumulative = 0, []
        for n in spread_equal(loads, c["bytes"] / c["n"], c["n"]):
            total += n
            cumulative.append(total)
        ends.append((c["_class"], cumulative))
    # One row for each size class: bounded by SIZE_BITS, not by the input.
    plan = F.broadcast(spark.createDataFrame(ends, "_c long, _ends array<long>"))
    placed = (numbered(groups, ["_class"], ["_group"], "_rank").join(plan, F.col("_class") == F.col("_c"))
              .select(F.col("_group").alias("_g"), F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))).alias("shard")))
    dealt = rows.join(placed, F.col("_group") == F.col("_g")).select(*places, "_id", "size", "text_crc32", "shard")
    stretch = F.coalesce(F.floor(F.col("_place0") / ORDER_BLOCKS), F.lit(-1)) if order else None
    return (numbered(stored(dealt, "shard-dealt"), ["shard"], [*places, "_id", "text_crc32", "size"], "slot", stretch)
            .select(F.col("_id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
