"""Row positions without a global sort: exact seeded splits and contiguous folds.

A global ``row_number`` funnels every row through one task.  Instead, the k-th
smallest value of an ordering column is found by repeated bucketing: count the
rows per bucket of the value range (a bounded aggregate), keep the bucket
holding rank k, and refine inside it until it is small enough to order.  Each
step is one distributed aggregate; afterwards a split or fold is a plain
comparison against a few boundary values, applied row by row with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_from_key

_BUCKETS = 4096
_SMALL = 50_000


def kth_smallest(df: DataFrame, order_col: str, k: int, tie_col: str | None = None) -> tuple:
    """The (order value, tie value) of the row at 1-based rank k in (order, tie) order."""
    cols = [order_col] + ([tie_col] if tie_col else [])
    sub = df.select(*cols).where(F.col(order_col).isNotNull())
    x = F.col(order_col).cast("double")
    remaining = k
    bounds = sub.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = bounds["lo"], bounds["hi"], bounds["n"]
    if n == 0 or k < 1 or k > n:
        raise ValueError(f"rank {k} outside 1..{n}")
    while n > _SMALL and hi > lo:
        width = (hi - lo) / _BUCKETS
        bucket = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(_BUCKETS - 1)).cast("int")
        counts = sorted((r[0], r[1]) for r in sub.groupBy(bucket.alias("b")).count().collect())
        before = 0
        for b, c in counts:
            if before + c >= remaining:
                break
            before += c
        remaining -= before
        sub = sub.where(bucket == F.lit(b))
        n = c
        new_lo = lo + b * width
        new_hi = hi if b == _BUCKETS - 1 else lo + (b + 1) * width
        if (new_lo, new_hi) == (lo, hi):
            break
        lo, hi = new_lo, new_hi
    order = [F.col(c).asc() for c in cols]
    row = sub.orderBy(*order).offset(remaining - 1).limit(1).first()
    return tuple(row[c] for c in cols)


def at_or_before(order: Column, tie: Column, bound: tuple) -> Column:
    """(order, tie) <= bound in lexicographic order."""
    return (order < F.lit(bound[0])) | ((order == F.lit(bound[0])) & (tie <= F.lit(bound[1])))


def exact_split(df: DataFrame, key: str, seed: int, fraction: float,
                first_label: str = "validation", rest_label: str = "train",
                column: str = "split", first_size: str = "ceil") -> DataFrame:
    """Adds a label column: exactly ceil(fraction * n) (or floor, by ``first_size``)
    rows with the smallest seeded key hash get ``first_label``.

    Membership depends only on the seed and the keys, not on order or partitioning.
    """
    u = uniform_from_key(key, seed)
    scored = df.withColumn("_u", u)
    n = scored.count()
    k = math.ceil(fraction * n) if first_size == "ceil" else math.floor(fraction * n)
    if k <= 0:
        return scored.withColumn(column, F.lit(rest_label)).drop("_u")
    if k >= n:
        return scored.withColumn(column, F.lit(first_label)).drop("_u")
    bound = kth_smallest(scored, "_u", k, key)
    label = F.when(at_or_before(F.col("_u"), F.col(key), bound), F.lit(first_label)).otherwise(F.lit(rest_label))
    return scored.withColumn(column, label).drop("_u")


def contiguous_folds(df: DataFrame, order_col: str, n_folds: int, column: str = "fold") -> DataFrame:
    """Folds 1..K as contiguous blocks in ``order_col`` order (a unique key); the
    first n mod K folds hold one extra row."""
    n = df.count()
    base, extra = divmod(n, n_folds)
    sizes = [base + (1 if i < extra else 0) for i in range(n_folds)]
    cuts, total = [], 0
    for s in sizes[:-1]:
        total += s
        cuts.append(total)
    bounds = [kth_smallest(df, order_col, c)[0] for c in cuts if 0 < c < n]
    fold = F.lit(1)
    for b in bounds:
        fold = fold + (F.col(order_col) > F.lit(b)).cast("int")
    return df.withColumn(column, fold.cast("int"))


def uniform_positions(df: DataFrame, u_col: str, tie_col: str, group_cols: Sequence[str] = (),
                      out: str = "pos", rows_per_bucket: int = 100_000) -> DataFrame:
    """0-based position of each row in (u, tie) order within each group, for a
    column ``u`` spread evenly over [0, 1) (a seeded hash).

    Rows are cut into equal-width buckets of u; bucket sizes (a table of at most
    groups x buckets rows) give each bucket's offset, and a window numbers the
    rows inside one bucket, so no task ever orders a whole group."""
    n_max = df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    buckets = max(1, min(1 << 20, -(-n_max // rows_per_bucket)))
    g = list(group_cols)
    b = F.least(F.floor(F.col(u_col) * buckets), F.lit(buckets - 1)).cast("long")
    tagged = df.withColumn("_bucket", b)
    sizes = tagged.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.partitionBy(*g).orderBy("_bucket")
                                       .rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select(*g, "_bucket", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(*g, "_bucket").orderBy(u_col, tie_col)) - 1
    numbered = tagged.withColumn("_rn", within)
    return (numbered.join(offsets, [*g, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset"))
