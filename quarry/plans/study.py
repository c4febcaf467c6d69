"""The speech-and-inequality study end to end: nine model families per target,
fitted on one seeded training split of the imputed modelling table and scored
on the held-out rows.

Rows: per-speech trade mentions joined to the country panel completed from the
first imputation.  Split: floor(0.8 N) training rows chosen by a seeded hash of
doc_id.  Linear families (least squares, additive splines, ridge, lasso, PCR,
PLS) are fitted from Gram moments gathered in one aggregate per family, keyed
by target and fold (fold 0 = test rows, 1..10 = cross-validation folds of the
training rows); tree ensembles are forests of ``models.trees``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_from_key
from quarry.models.gram import LinearFit, Moments, gram_per_target, no_moments, ols, sse
from quarry.models.linear import intercept_only, lasso, pcr, pls, ridge
from quarry.models.splines import Spline, fit_additive, grouped_moments, quantile_knots
from quarry.models.trees import assemble, forest, spread
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.rows import exact_split
from quarry.plans.inequality import PCR_COMPONENTS, PLS_COMPONENTS
from quarry.plans.panel import PREDICTORS, TARGETS, complete_panel, imputation_table, join_model_table, parse_panel
from quarry.plans.speeches import dictionary_counts
from quarry.session import content_key, output_path, reuse_or_write
from quarry.sources.corpus import corpus
from quarry.sources.tables import read_table
from quarry.sources.writers import write_table

SEED = 1
TRAIN_SHARE = 0.8
N_FOLDS = 10
LAMBDA_GRID = [10 ** (4 - 6 * i / 99) for i in range(100)]
SPLINE_TERMS = {
    "poverty": [("pop_growth", 2), ("log_gdp_pc", 2)],
    "gini": [("trade_mentions", 3), ("trade_openness", 3), ("pop_growth", 3)],
    "income_share": [("trade_mentions", 3), ("trade_openness", 3), ("pop_growth", 3)],
}
FAMILIES = ["linear", "additive", "ridge", "lasso", "pcr", "pls", "boosting", "bagging", "random_forest"]


def study_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed modelling rows with a ``fold`` column: 0 for test rows, 1..10 for training rows.

    The rows are stored under a fingerprint of the two input tables' contents, so
    every study job over the same inputs shares one imputation."""
    speeches_raw = read_table(spark, tables_dir, "speeches")
    panel_raw = read_table(spark, tables_dir, "country_panel")

    def build() -> DataFrame:
        mentions = dictionary_counts(corpus(speeches_raw))
        panel = parse_panel(panel_raw)
        completed = complete_panel(panel, imputation_table(spark, tables_dir))
        rows = join_model_table(mentions, completed)
        split = exact_split(rows, "doc_id", SEED, TRAIN_SHARE, "train", "test", first_size="floor")
        fold = (F.floor(uniform_from_key("doc_id", SEED, ":fold") * N_FOLDS) + 1).cast("int")
        return split.withColumn("fold", F.when(F.col("split") == "train", fold).otherwise(F.lit(0))).drop("split")

    key = content_key(speeches_raw, panel_raw)
    return reuse_or_write(spark, output_path(spark, "text_panel_study", tables_dir, "model_rows", key), build)


def _split_moments(by_fold: dict, target: str, names: Sequence[str]) -> tuple[Moments, Moments, dict]:
    folds = {f: replace(m, names=list(names)) for (t, f), m in by_fold.items() if t == target}
    empty = no_moments(names)
    train = empty
    for f, m in folds.items():
        if f != 0:
            train = train + m
    return train, folds.get(0, empty), {f: m for f, m in folds.items() if f != 0}


def _score(test: Moments, fit: LinearFit, target: str) -> tuple[float | None, float | None]:
    if test.n == 0:
        return None, None
    mse = sse(test, fit.predictors, fit.intercept, fit.coef, target) / test.n
    var = float(test.scatter([target], [target])[0, 0]) / test.n
    return mse, (1 - mse / var) if var > 0 else None


def _moments(rows: DataFrame, predictors: Sequence[str]) -> dict:
    return gram_per_target(rows, predictors, TARGETS, group_col="fold", target_name="y")


def _cv_path(train: Moments, folds: dict, method) -> list[float]:
    """Pooled cross-validated squared error along the penalty grid (largest penalty
    first; lasso fits start from the previous penalty's solution)."""
    errs = [0.0] * len(LAMBDA_GRID)
    for m in folds.values():
        rest = train - m
        start = None
        for i, lam in enumerate(LAMBDA_GRID):
            fit = method(rest, PREDICTORS, "y", lam) if method is ridge \
                else lasso(rest, PREDICTORS, "y", lam, start=start)
            start = fit.gamma
            errs[i] += sse(m, PREDICTORS, fit.intercept, fit.coef, "y")
    return [e / train.n for e in errs]


def _linear_scores(rows: DataFrame, families: Sequence[str] = ("linear", "ridge", "lasso", "pcr", "pls")) -> dict:
    """Least-squares families per target: (n_train, n_test, {family: ((mse, r2), extras)})."""
    by_fold = _moments(rows, PREDICTORS)
    names = PREDICTORS + ["y"]
    out = {}
    for t in TARGETS:
        train, test, folds = _split_moments(by_fold, t, names)
        if train.n < 3:
            continue
        res = {}
        if "linear" in families:
            res["linear"] = (_score(test, ols(train, PREDICTORS, "y"), "y"), {})
        for fam, method in (("ridge", ridge), ("lasso", lasso)):
            if fam not in families:
                continue
            cv = _cv_path(train, folds, method)
            best = int(np.argmin(cv))
            fit = method(train, PREDICTORS, "y", LAMBDA_GRID[best])
            res[fam] = (_score(test, fit, "y"), {"lambda_best": LAMBDA_GRID[best], "cv_mse": cv[best],
                                                 "n_nonzero": int(np.count_nonzero(fit.coef))})
        if "pcr" in families:
            res["pcr"] = (_score(test, pcr(train, PREDICTORS, "y", PCR_COMPONENTS[t]), "y"), {})
        if "pls" in families:
            res["pls"] = (_score(test, pls(train, PREDICTORS, "y", PLS_COMPONENTS[t]), "y"), {})
        out[t] = (int(train.n), int(test.n), res)
    return out


def _coefs(fit: LinearFit) -> tuple[float, np.ndarray]:
    return fit.intercept, fit.coef


KNOTS = 10


def additive_scores(rows: DataFrame, target: str, terms: Sequence[tuple[str, int]]) -> tuple | None:
    """(n_train, n_test, (mse, r2)) of one smooth curve per (predictor, degrees of freedom)."""
    columns = [c for c, _ in terms]
    complete = rows.where(F.greatest(*[F.col(p).isNull() for p in {*PREDICTORS, *columns, target}]) == F.lit(False))
    train_rows = complete.where(F.col("fold") > 0)
    centre = train_rows.agg(F.avg(target)).first()[0]
    if centre is None:
        return None
    knots = quantile_knots(train_rows, columns, KNOTS)
    splines = [Spline(knots[c]) for c in columns]

    def expand(x: np.ndarray) -> np.ndarray:
        return np.column_stack([*[s.basis(x[:, i]) for i, s in enumerate(splines)], x[:, -1] - centre])

    names = [f"{c}__{i}" for c, s in zip(columns, splines) for i in range(s.size)]
    part = complete.withColumn("_part", (F.col("fold") > 0).cast("int"))
    moments = grouped_moments(part, [*columns, target], "_part", expand, [*names, "y"])
    train, test = moments[1], moments.get(0, no_moments([*names, "y"]))
    if train.n < 3:
        return None
    fit = fit_additive(train, "y", splines, [df for _, df in terms])
    return int(train.n), int(test.n), _score(test, LinearFit(names, fit.intercept, fit.coef), "y")


def _additive_scores(rows: DataFrame) -> dict:
    return {t: found for t in TARGETS if (found := additive_scores(rows, t, SPLINE_TERMS[t]))}


def _forest_scores(rows: DataFrame, num_trees: int, tried: int, seed: int = SEED) -> dict:
    out = {}
    data = assemble(rows.where(F.greatest(*[F.col(p).isNull() for p in PREDICTORS]) == F.lit(False)), PREDICTORS)
    for t in TARGETS:
        d = data.where(F.col(t).isNotNull()).withColumn("label", F.col(t))
        train, test = d.where(F.col("fold") > 0), d.where(F.col("fold") == 0)
        n_train, n_test = train.count(), test.count()
        if n_train < 2 or n_test == 0:
            continue
        model = forest(num_trees, seed=seed, tried=tried).fit(spread(train))
        s = model.transform(test).agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"),
                                      F.var_pop("label").alias("v")).first()
        r2 = 1 - s["mse"] / s["v"] if s["v"] else None
        out[t] = (n_train, n_test, (s["mse"], r2))
    return out


def _rows_of(results: dict) -> list[tuple]:
    return [(t, n_tr, n_te, mse, r2) for t, (n_tr, n_te, (mse, r2)) in results.items()]


_SCORE_SCHEMA = "target string, n_train bigint, n_test bigint, mse double, r2 double"


def text_panel_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = study_rows(spark, tables_dir)
    table = []
    for t, (n_tr, n_te, res) in _linear_scores(rows).items():
        for fam, ((mse, r2), _) in res.items():
            table.append((t, fam, n_tr, n_te, mse, r2))
    for t, (n_tr, n_te, (mse, r2)) in _additive_scores(rows).items():
        table.append((t, "additive", n_tr, n_te, mse, r2))
    for fam, (trees, tried) in (("bagging", (1000, 0)), ("random_forest", (500, 2))):
        for t, (n_tr, n_te, (mse, r2)) in _forest_scores(rows, trees, tried).items():
            table.append((t, fam, n_tr, n_te, mse, r2))
    sweep = _sweep(rows, SHRINKAGE_RATES, BOOST_TREES)
    for t, (_, mse, _) in _best_rates(sweep).items():
        var = sweep.test_var[t]
        table.append((t, "boosting", sweep.n_train[t], sweep.n_test[t], mse, 1 - mse / var if var else None))
    out = spark.createDataFrame(table, "target string, model string, n_train bigint, n_test bigint, "
                                       "mse double, r2 double")
    write_table(out.groupBy("target").pivot("model", FAMILIES).agg(F.first("r2")),
                output_path(spark, "text_panel_study", tables_dir, "r2_table"))
    return write_table(out, output_path(spark, "text_panel_study", tables_dir, "scores"))


def _penalized_cv(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    rows = study_rows(spark, tables_dir)
    out = []
    for t, (n_tr, n_te, res) in _linear_scores(rows, (family,)).items():
        (mse, r2), extra = res[family]
        row = [t, extra["lambda_best"], extra["cv_mse"]]
        if family == "lasso":
            row.append(extra["n_nonzero"])
        out.append(tuple(row + [n_tr, n_te, mse, r2]))
    schema = "target string, lambda_best double, cv_mse double, " + \
        ("n_nonzero int, " if family == "lasso" else "") + "n_train bigint, n_test bigint, mse double, r2 double"
    return spark.createDataFrame(out, schema)


def ridge_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _penalized_cv(spark, tables_dir, "ridge")


def lasso_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _penalized_cv(spark, tables_dir, "lasso")


def additive_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.createDataFrame(_rows_of(_additive_scores(study_rows(spark, tables_dir))), _SCORE_SCHEMA)


def bagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.createDataFrame(_rows_of(_forest_scores(study_rows(spark, tables_dir), 1000, 0)), _SCORE_SCHEMA)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.createDataFrame(_rows_of(_forest_scores(study_rows(spark, tables_dir), 500, 2)), _SCORE_SCHEMA)


def component_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated error for 0..8 components of PCR and PLS (training folds only)."""
    rows = study_rows(spark, tables_dir)
    by_fold = _moments(rows, PREDICTORS)
    names = PREDICTORS + ["y"]
    out = []
    for t in TARGETS:
        train, _, folds = _split_moments(by_fold, t, names)
        if train.n < 3:
            continue
        for method_name, method in (("pcr", pcr), ("pls", pls)):
            for k in range(0, len(PREDICTORS) + 1):
                err = 0.0
                for m in folds.values():
                    rest = train - m
                    fit = intercept_only(rest, PREDICTORS, "y") if k == 0 else method(rest, PREDICTORS, "y", k)
                    err += sse(m, PREDICTORS, fit.intercept, fit.coef, "y")
                out.append((t, method_name, k, err / train.n if train.n else None))
    return spark.createDataFrame(out, "target string, method string, ncomp int, cv_mse double")


def importance_permutation(spark: SparkSession, tables_dir: str, num_trees: int = 1000) -> DataFrame:
    """Rise in test error of the bagged trees when one predictor is shuffled among
    the test rows.  Every predictor's shuffle is scored in one pass: the test rows
    are repeated once per predictor, the predictor's values are moved along a
    seeded random permutation (positions from ``uniform_positions``), and one
    model transform scores all variants."""
    from quarry.operators.rows import uniform_positions
    rows = study_rows(spark, tables_dir)
    complete = rows.where(F.greatest(*[F.col(p).isNull() for p in PREDICTORS]) == F.lit(False))
    out = []
    for t in TARGETS:
        d = complete.where(F.col(t).isNotNull()).withColumn("label", F.col(t))
        train = assemble(d.where(F.col("fold") > 0), PREDICTORS)
        test = d.where(F.col("fold") == 0).select("doc_id", "label", *PREDICTORS)
        if train.count() < 2 or test.count() == 0:
            continue
        model = forest(num_trees, seed=SEED).fit(spread(train))
        base_mse = model.transform(assemble(test, PREDICTORS)).agg(
            F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
        preds = F.array(*[F.lit(p) for p in PREDICTORS])
        long = test.select("*", F.explode(preds).alias("_p"))
        value = F.coalesce(*[F.when(F.col("_p") == p, F.col(p)) for p in PREDICTORS])
        src = uniform_positions(long.withColumn("_u", uniform_from_key(F.concat_ws(":", "doc_id", "_p"), SEED, ":perm")),
                                "_u", "doc_id", ["_p"]).select("_p", "pos", value.alias("_moved"))
        dst = uniform_positions(long.withColumn("_u", uniform_from_key("doc_id", SEED, ":rows")),
                                "_u", "doc_id", ["_p"])
        shuffled = dst.join(src, ["_p", "pos"]).select(
            "_p", "label", *[F.when(F.col("_p") == p, F.col("_moved")).otherwise(F.col(p)).alias(p)
                             for p in PREDICTORS])
        scored = model.transform(assemble(shuffled, PREDICTORS)).groupBy("_p").agg(
            F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"))
        for r in scored.collect():
            inc = r["mse"] - base_mse
            out.append((t, r["_p"], inc, 100 * inc / base_mse if base_mse else None))
    df = spark.createDataFrame(out, "target string, predictor string, mse_increase double, pct_increase double")
    from pyspark.sql import Window
    w = Window.partitionBy("target").orderBy(F.desc("mse_increase"), "predictor")
    return df.withColumn("rank", F.rank().over(w).cast("int"))


SHRINKAGE_RATES = [10 ** (-10 + 0.1 * i) for i in range(103)]
BOOST_TREES = 1000


def _sweep(rows: DataFrame, rates: Sequence[float], n_trees: int):
    """Boosted stumps for all targets and rates, from one pass over the study rows."""
    from quarry.models.boosting import boost_stumps
    complete = rows.where(F.greatest(*[F.col(p).isNull() for p in PREDICTORS + TARGETS]) == F.lit(False))
    return boost_stumps(complete, "doc_id", PREDICTORS, TARGETS, rates, n_trees, seed=SEED, bag=0.5, min_leaf=10)


def _best_rates(res) -> dict:
    best = {}
    for m, (t, r) in enumerate(res.models):
        mse = res.test_mse[m]
        if np.isnan(mse):
            continue
        if t not in best or mse < best[t][1] or (mse == best[t][1] and r < best[t][0]):
            best[t] = (r, float(mse), m)
    return best


def tune_shrinkage(spark: SparkSession, tables_dir: str, rates: Sequence[float] = SHRINKAGE_RATES,
                   n_trees: int = BOOST_TREES) -> DataFrame:
    """Train and test error of boosted stumps for every rate, all rates and targets
    boosted together in the same jobs; the least test error per target is marked."""
    res = _sweep(study_rows(spark, tables_dir), rates, n_trees)
    best = _best_rates(res)
    out = [(t, r, float(res.train_mse[m]), float(res.test_mse[m]), best.get(t, (None,))[0] == r)
           for m, (t, r) in enumerate(res.models)]
    return spark.createDataFrame(out, "target string, rate double, train_mse double, test_mse double, is_best boolean")


def boosting(spark: SparkSession, tables_dir: str, rates: Sequence[float] = SHRINKAGE_RATES,
             n_trees: int = BOOST_TREES) -> DataFrame:
    """Boosted stumps at each target's best rate.  The sweep's fits are
    deterministic (seeded half-samples), so the model at the best rate is the
    refit at that rate."""
    res = _sweep(study_rows(spark, tables_dir), rates, n_trees)
    out = []
    for t, (r, mse, m) in _best_rates(res).items():
        var = res.test_var[t]
        out.append((t, r, res.n_train[t], res.n_test[t], mse, 1 - mse / var if var else None))
    return spark.createDataFrame(out, "target string, rate double, n_train bigint, n_test bigint, mse double, r2 double")


def importance_impurity(spark: SparkSession, tables_dir: str, rates: Sequence[float] = SHRINKAGE_RATES,
                        n_trees: int = BOOST_TREES, forest_trees: int = 500) -> DataFrame:
    """Predictor importance per target from a Gini classification forest on the
    target's training quintiles and from the boosting model's relative influence."""
    from pyspark.sql import Window
    rows = study_rows(spark, tables_dir)
    complete = rows.where(F.greatest(*[F.col(p).isNull() for p in PREDICTORS]) == F.lit(False))
    out = []
    for t in TARGETS:
        train = complete.where((F.col("fold") > 0) & F.col(t).isNotNull())
        cuts = exact_quantiles(train, [t], [0.2, 0.4, 0.6, 0.8])[t]
        if None in cuts:
            continue
        label = sum((F.col(t) > F.lit(float(c))).cast("double") for c in cuts)
        data = assemble(train.withColumn("label", label), PREDICTORS)
        model = forest(forest_trees, seed=SEED, tried=2, classes=5).fit(spread(data))
        imp = model.featureImportances.toArray()
        out += [(t, "forest", p, float(v)) for p, v in zip(PREDICTORS, imp)]
    res = _sweep(rows, rates, n_trees)
    for t, (r, _, m) in _best_rates(res).items():
        infl = res.influence[m]
        total = infl.sum()
        out += [(t, "boosting", p, float(100 * v / total) if total > 0 else 0.0) for p, v in zip(PREDICTORS, infl)]
    df = spark.createDataFrame(out, "target string, source string, predictor string, importance double")
    w = Window.partitionBy("target", "source").orderBy(F.desc("importance"))
    return df.withColumn("rank", F.rank().over(w).cast("int"))
