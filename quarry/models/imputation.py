"""Multiple imputation by bootstrapped regression and predictive mean matching.

For each of ``m`` imputations (all carried through the same jobs as an extra
key) the variables with gaps are visited in turn: smooth curves of all other
variables are fitted to a smooth curve of the variable from weighted
cross-products (Poisson(1) bootstrap weights derived from a seeded hash of the
row key), every row gets a prediction, and each missing cell takes the observed value of a nearby donor:
the observed rows with the closest predictions just below and just above,
one of them drawn with probability favouring the nearer.  Donors are found
with windows inside prediction buckets (each bucket's edge donors are copied
into the neighbouring buckets, so no search crosses a bucket and nothing is
paired by a cross join).  Each fill is therefore an observed value of the same
variable.  Every sweep ends by writing the state to the shared work folder,
which keeps the lineage short and survives executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_from_key
from quarry.models.splines import Spline, fit_transforms, quantile_knots, weighted_moments
from quarry.session import scratch_path

#: Knots of the curves: each variable enters as a line and two bends.
KNOTS = 4

# Inverse CDF of Poisson(1): cumulative probabilities for k = 0..7.
_POISSON1_CDF = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1)) for k in range(8)]


def poisson1(u: Column) -> Column:
    """A Poisson(1) draw from a uniform number (bootstrap weight)."""
    w = F.lit(8)
    for k in reversed(range(8)):
        w = F.when(u < F.lit(_POISSON1_CDF[k]), F.lit(k)).otherwise(w)
    return w.cast("double")


def _fit_all(state: DataFrame, splines: dict[str, Spline], targets: Sequence[str], key: str,
             seed: int, sweep: int) -> dict[tuple[int, int], tuple[float, np.ndarray]]:
    """For each imputation and target, curves of all other variables that follow a curve of the target.

    Every (imputation, target) has its own bootstrap weights.  All fits come from one pass over the state."""
    def weight(t: str) -> Column:
        u = uniform_from_key(F.concat_ws(":", F.col(key), F.col("imputation").cast("string"), F.lit(t)), seed, f":boot:{sweep}")
        return F.when(F.col(f"_obs_{t}"), poisson1(u)).otherwise(F.lit(0.0))

    columns = {v: [f"{v}__{i}" for i in range(s.size)] for v, s in splines.items()}
    rows = state.select("imputation", F.array(*[weight(t) for t in targets]).alias("_weights"), *splines)
    moments = weighted_moments(rows, list(splines), "imputation", "_weights", _expand(splines), [c for names in columns.values() for c in names])
    fits = {}
    for (imputation, at), m in moments.items():
        others = [c for v, names in columns.items() if v != targets[at] for c in names]
        fits[imputation, at] = fit_transforms(m, columns[targets[at]], others) if others else (0.0, np.zeros(0))
    return fits


def _expand(splines: dict[str, Spline]):
    ordered = list(splines.values())
    return lambda x: np.column_stack([s.basis(x[:, i]) for i, s in enumerate(ordered)])


def _predictions(fits: dict, splines: dict[str, Spline], targets: Sequence[str]) -> Column:
    """Per row, what the fitted curves of the other variables predict for each target."""
    names = [v for v, s in splines.items() for _ in range(s.size)]
    expand = _expand(splines)

    @F.arrow_udf("array<double>")
    def predict(imputation: pa.Array, *values: pa.Array) -> pa.Array:
        x = expand(np.column_stack([v.to_numpy(zero_copy_only=False) for v in values]))
        out = np.zeros((len(x), len(targets)))
        group = imputation.to_numpy()
        for (i, at), (intercept, coef) in fits.items():
            rows = group == i
            others = [k for k, v in enumerate(names) if v != targets[at]]
            out[rows, at] = intercept + x[np.ix_(rows, others)] @ coef
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(targets), pa.int32()), pa.array(out.ravel()))

    return predict(F.col("imputation"), *[F.col(v) for v in splines])


def _draw(long: DataFrame, key: str, seed: int, sweep: int, buckets: int) -> DataFrame:
    """For each (row, imputation, variable) to fill, the value of a nearby donor.

    ``long`` holds (imputation, _t, key, _pred, _o, _v): every row's prediction for
    each target variable, with its observed value where ``_o``."""
    grp = ["imputation", "_t"]
    if buckets == 1:
        both = long.withColumn("_b", F.lit(0))
    else:
        bounds = long.groupBy(*grp).agg(F.min("_pred").alias("_lo"), F.max("_pred").alias("_hi"))
        scored = long.join(F.broadcast(bounds), grp)  # bounded: imputations x variables
        width = (F.col("_hi") - F.col("_lo")) / F.lit(buckets)
        b = F.when(width > 0, F.least(F.floor((F.col("_pred") - F.col("_lo")) / width), F.lit(buckets - 1))) \
            .otherwise(F.lit(0)).cast("int")
        scored = scored.withColumn("_b", b).drop("_lo", "_hi")
        # The last donor below and the first one above each bucket come from a table of one row per
        # bucket, so the fills are the same for any number of buckets.
        donor = F.when(F.col("_o"), F.struct("_pred", "_v"))
        ends = scored.groupBy(*grp, "_b").agg(F.max(donor).alias("_hi"), F.min(donor).alias("_lo"))
        along = Window.partitionBy(*grp).orderBy("_b")
        below = F.last("_hi", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1))
        above = F.first("_lo", ignorenulls=True).over(along.rowsBetween(1, Window.unboundedFollowing))
        copies = (ends.withColumns({"_below": below, "_above": above}).select(*grp, "_b", F.explode(F.array("_below", "_above")).alias("_d")).where("_d is not null")
                  .select(*grp, "_b", "_d._pred", "_d._v", F.lit(True).alias("_o"), F.lit(None).cast(long.schema[key].dataType).alias(key)))
        both = scored.unionByName(copies)
    # Nearest donor below and above, all found along one sort order.  Donors come before the rows that
    # share their prediction, so the least of them, if any, is also the nearest one above.
    both = both.select(*grp, "_b", key, "_pred", "_o", "_v", F.when(F.col("_o"), F.struct("_pred", "_v")).alias("_donor"))
    parts = Window.partitionBy(*grp, "_b")
    order = [F.col("_pred").asc(), F.col("_o").desc(), F.col("_v").asc()]
    level = F.min("_donor").over(parts.orderBy("_pred").rangeBetween(Window.currentRow, Window.currentRow))
    later = F.expr(f"lead(_donor) IGNORE NULLS OVER (PARTITION BY {', '.join(grp)}, _b ORDER BY _pred ASC, _o DESC, _v ASC)")
    near = both.select(*grp, key, "_pred", "_o",
                       F.last("_donor", ignorenulls=True).over(parts.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)).alias("_below"),
                       later.alias("_later"), level.alias("_level")).where(~F.col("_o"))
    near = near.withColumn("_above", F.coalesce("_level", "_later")).select(
        *grp, key, "_pred", F.col("_below._v").alias("_bv"), F.col("_below._pred").alias("_bp"),
        F.col("_above._v").alias("_av"), F.col("_above._pred").alias("_ap"))
    d_below, d_above = F.col("_pred") - F.col("_bp"), F.col("_ap") - F.col("_pred")
    u = uniform_from_key(F.concat_ws(":", F.col(key), F.col("imputation").cast("string"), F.col("_t")),
                         seed, f":draw:{sweep}")
    p_below = F.when(d_below + d_above > 0, d_above / (d_below + d_above)).otherwise(F.lit(0.5))
    pick = (F.when(F.col("_bv").isNull(), F.col("_av")).when(F.col("_av").isNull(), F.col("_bv"))
            .when(u < p_below, F.col("_bv")).otherwise(F.col("_av")))
    return near.select("imputation", key, "_t", pick.alias("_fill"))


def multiple_imputation(panel: DataFrame, key_cols: Sequence[str], variables: Sequence[str],
                        m: int = 5, sweeps: int = 3, seed: int = 1, buckets: int | None = None) -> DataFrame:
    """(key..., variable, imputation, value) for every missing cell, ``m`` times.

    Values are always observed ones.  A variable without any value therefore has null
    values, and takes no part in filling the others.

    Each sweep refits every incomplete variable on the current completed values
    (one aggregate for all variables and imputations), draws new fills for all of
    them (one windowed job) and writes the state to the shared work folder."""
    spark = panel.sparkSession
    key = "_row"

    def materialise(df: DataFrame, step: str) -> DataFrame:
        """Writes the state to the shared work folder and reads it back: one pass,
        and a short lineage for the next sweep."""
        path = scratch_path(spark, f"imputation-{step}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    variables = list(variables)
    base = panel.select(*key_cols, *[F.col(v).cast("double").alias(v) for v in variables]) \
        .withColumn(key, F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]))
    summary = base.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(v).alias(v) for v in variables],
                       *[F.count_if(F.col(v).isNull()).alias(f"_gap_{v}") for v in variables]).first()
    # A variable without any value predicts nothing and has no donors.
    known = [v for v in variables if summary[v] is not None]
    todo = [v for v in known if summary[f"_gap_{v}"] > 0]
    splines = {v: Spline(k) for v, k in quantile_knots(base, known, KNOTS).items()} if todo else {}
    if buckets is None:
        buckets = max(1, min(4096, summary["_n"] // 50_000))
    state = base.select(
        key, *key_cols, F.explode(F.sequence(F.lit(1), F.lit(m))).alias("imputation"),
        *[F.col(v).isNotNull().alias(f"_obs_{v}") for v in variables],
        *[F.coalesce(F.col(v), F.lit(summary[v])).alias(v) for v in variables])
    state = materialise(state, "start")
    for sweep in range(sweeps if todo else 0):
        fits = _fit_all(state, splines, todo, key, seed, sweep)
        # Stored, because the search for donors reads the predictions several times.
        predicted = materialise(state.select("imputation", key, *[f"_obs_{t}" for t in todo], *todo, _predictions(fits, splines, todo).alias("_preds")),
                                f"predictions{sweep}")
        # Donors need no key.
        arr = F.array(*[F.struct(F.lit(t).alias("_t"), F.when(~F.col(f"_obs_{t}"), F.col(key)).alias(key), F.col("_preds")[i].alias("_pred"),
                                 F.col(f"_obs_{t}").alias("_o"), F.col(t).alias("_v")) for i, t in enumerate(todo)])
        long = predicted.select("imputation", F.explode(arr).alias("_p")).select("imputation", "_p.*")
        fills = _draw(long, key, seed, sweep, buckets)
        wide = fills.groupBy("imputation", key).pivot("_t", todo).agg(F.first("_fill"))
        wide = wide.select("imputation", key, *[F.col(t).alias(f"_fill_{t}") for t in todo])
        joined = state.join(wide, ["imputation", key], "left")
        state = joined.select(key, *key_cols, "imputation", *[f"_obs_{v}" for v in variables],
                              *[(F.when(F.col(f"_obs_{v}"), F.col(v)).otherwise(F.col(f"_fill_{v}")).alias(v)
                                 if v in todo else F.col(v)) for v in variables])
        state = materialise(state, f"sweep{sweep}")
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value"),
                               F.col(f"_obs_{v}").alias("observed")) for v in variables])
    return (state.select(*key_cols, "imputation", F.explode(cells).alias("c"))
            .where(~F.col("c.observed"))
            .select(*key_cols, "c.variable", F.col("imputation").cast("int").alias("imputation"),
                    F.col("c.value").alias("value")))
