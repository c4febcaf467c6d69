"""Feature preparation and model as one fitted MLlib pipeline that can be saved and loaded.

The preparation is a SQL step that carries everything learned on the training rows: fill
values, most frequent texts and levels.  A saved pipeline therefore needs no other file, and
whoever loads it passes raw rows.  With a forest of this library it loads where the library is installed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from quarry.models.trees import FEATURES, spread
from quarry.operators.features import CategoricalEncoder


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number_sql(column: str, fill: float = 0.0) -> str:
    """The column as a double, with ``fill`` for null, NaN and infinity."""
    x = f"CAST({_name(column)} AS DOUBLE)"
    return f"CASE WHEN isnan({x}) OR abs({x}) = double('Infinity') THEN {fill!r}D ELSE coalesce({x}, {fill!r}D) END"


def level_sql(encoder: CategoricalEncoder) -> list[str]:
    """One 0/1 expression per level, in the order of ``encoder.feature_names()``."""
    return [f"CASE WHEN coalesce({_name(c)}, {_text(encoder.modes[c])}) = {_text(level)} THEN 1D ELSE 0D END"
            for c, levels in encoder.levels.items() for level in levels]


def fit_pipeline(train: DataFrame, label: str, numbers: Sequence[str], texts: Sequence[str], learner: Estimator) -> PipelineModel:
    """``learner`` fitted to the numeric columns, with gaps filled by 0, and the levels of the text columns.

    Text columns with ten or more values in the training rows are left out.  ``learner`` reads
    ``label`` and ``features``; the pipeline needs neither the label nor any other column."""
    values = [number_sql(c) for c in numbers] + level_sql(CategoricalEncoder.fit(train, texts))
    columns = [f"_feature_{i}" for i in range(len(values))]
    fields = ", ".join(f"{v} AS {c}" for v, c in zip(values, columns))
    steps = [SQLTransformer(statement=f"SELECT *, {fields} FROM __THIS__"), VectorAssembler(inputCols=columns, outputCol=FEATURES)]
    rows = PipelineModel(steps).transform(train.withColumnRenamed(label, "label")).select("label", FEATURES)
    return PipelineModel([*steps, learner.fit(spread(rows))])
