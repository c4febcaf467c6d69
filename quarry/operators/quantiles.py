"""Exact quantiles of many columns at once, with bounded memory in every task.

Spark's exact percentile keeps every distinct value of a column in one task.  Here a
quantile sketch proposes two values close below and above each wanted rank.  Counting
all rows between the proposed values then tells where each rank lies: on one of the
values, which is the answer, or in a gap that holds a few thousandths of the rows.
Large gaps are cut again; the values of small ones are sorted.  Every step is one
aggregate for all columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.cleaning import finite_or_null

#: The sketch is off by at most a share 1 / ACCURACY of the rows.
ACCURACY = 10_000
#: A gap with at most this many rows is sorted.
SMALL = 4096


@dataclass(frozen=True)
class Gap:
    """The rows of a column between two cuts, of which ``before`` rows come earlier."""
    code: int
    before: int
    rows: int


def _code(x: Column, cuts: Sequence[float]) -> Column:
    """2k for values between cut k - 1 and cut k, 2k + 1 for cut k itself."""
    at = F.array(*[F.lit(c) for c in cuts]).cast("array<double>")
    return F.size(F.filter(at, lambda c: c < x)) + F.size(F.filter(at, lambda c: c <= x))


def _around(shares: Sequence[float]) -> list[float]:
    """A share just below and one just above each wanted share, beyond the sketch's error."""
    return [min(1.0, max(0.0, s + d)) for s in shares for d in (-2 / ACCURACY, 2 / ACCURACY)]


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], small: int = SMALL) -> dict[str, list[float | None]]:
    """The quantiles of each column, linearly interpolated at p * (n - 1) of its sorted values.

    Null, NaN and infinity are skipped; a column without values has null quantiles."""
    x = [f"_x{i}" for i in range(len(columns))]
    values = df.select(*[finite_or_null(F.col(f"`{c}`").cast("double")).alias(name) for c, name in zip(columns, x)])
    if not x or not probabilities:
        return {c: [] for c in columns}
    first = values.agg(*[F.struct(F.count(name).alias("n"), F.percentile_approx(name, _around(probabilities), ACCURACY).alias("near")).alias(name)
                         for name in x]).first()
    n = [first[name]["n"] for name in x]
    wanted = [{r for p in probabilities for r in (math.floor(p * (rows - 1)), math.ceil(p * (rows - 1)))} if rows else set() for rows in n]
    cuts = [sorted(set(first[name]["near"] or [])) for name in x]
    found: list[dict[int, float]] = [{} for _ in x]

    def coded() -> DataFrame:
        cells = [F.struct(F.lit(i).alias("column"), F.col(name).alias("x"), _code(F.col(name), cuts[i]).alias("code")) for i, name in enumerate(x)]
        return values.select(F.explode(F.array(*cells)).alias("c")).select("c.*").where("x is not null")

    while True:
        counts: dict[int, dict[int, int]] = {i: {} for i in range(len(x))}
        for column, code, rows in coded().groupBy("column", "code").count().collect():  # at most two per cut
            counts[column][code] = rows
        gaps: list[dict[int, Gap]] = [{} for _ in x]
        for i, ranks in enumerate(wanted):
            before = 0
            for code, rows in sorted(counts[i].items()):
                for rank in (r for r in ranks if before <= r < before + rows and r not in found[i]):
                    if code % 2:
                        found[i][rank] = cuts[i][code // 2]
                    else:
                        gaps[i][rank] = Gap(code, before, rows)
                before += rows
        large = [(i, gap) for i, of in enumerate(gaps) for gap in set(of.values()) if gap.rows > small]
        if not large:
            break
        sketches = []
        for i, gap in large:
            low, high = gap.code // 2 - 1, gap.code // 2
            inside = (F.col(x[i]) > cuts[i][low]) if low >= 0 else F.lit(True)
            inside = inside & (F.col(x[i]) < cuts[i][high]) if high < len(cuts[i]) else inside
            shares = _around([(rank - gap.before) / gap.rows for rank, of in gaps[i].items() if of == gap])
            sketches.append(F.percentile_approx(F.when(inside, F.col(x[i])), shares, ACCURACY))
        for (i, _), near in zip(large, values.agg(*sketches).first()):
            cuts[i] = sorted({*cuts[i], *near})

    pick = [(i, gap.code) for i, of in enumerate(gaps) for gap in set(of.values())]
    if pick:
        rows = coded().where(F.struct("column", "code").isin([F.struct(F.lit(i), F.lit(code)) for i, code in pick]))
        sorted_values = {(r.column, r.code): r.values for r in
                         rows.groupBy("column", "code").agg(F.sort_array(F.collect_list("x")).alias("values")).collect()}
        for i, of in enumerate(gaps):
            found[i] |= {rank: sorted_values[i, gap.code][rank - gap.before] for rank, gap in of.items()}

    def quantile(i: int, p: float) -> float | None:
        if not n[i]:
            return None
        at = p * (n[i] - 1)
        low, high = found[i][math.floor(at)], found[i][math.ceil(at)]
        return low + (high - low) * (at - math.floor(at))

    return {c: [quantile(i, p) for p in probabilities] for i, c in enumerate(columns)}
