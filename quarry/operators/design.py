"""Design matrices: predictors given by name, text columns as factors, and interactions between them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.models.gram import Moments
from quarry.models.splines import grouped_moments

#: Least squares compares every pair of columns on the driver, so their number is limited.
MOST_COLUMNS = 5000


@dataclass
class Design:
    """The columns of a design matrix.  Each is a product of parts: (column, None) for a number,
    (column, value) for 1 where the column has this value and 0 elsewhere."""
    columns: dict[str, list[tuple[str, str | None]]]

    @classmethod
    def fit(cls, df: DataFrame, terms: Sequence[str]) -> "Design":
        """Reads the levels of all text columns in ``terms`` from ``df``.

        A term is a column name, or several joined by ``:`` for their interaction.  A text column has
        one column per level but the first, in code-point order.  Terms keep their order."""
        names = dict.fromkeys(c for term in terms for c in term.split(":"))
        factors = [c for c in names if isinstance(df.schema[c].dataType, StringType)]
        levels: dict[str, list[str]] = {}
        for c in factors:
            distinct = [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().limit(MOST_COLUMNS + 1).collect()]
            levels[c] = sorted(distinct)[1:]
        columns = {}
        for term in terms:
            parts: list[list[tuple[str, str | None]]] = [[]]
            for c in term.split(":"):
                options = [(c, v) for v in levels[c]] if c in levels else [(c, None)]
                parts = [p + [o] for o in options for p in parts]
            columns |= {":".join(c if v is None else f"{c}={v}" for c, v in p): p for p in parts}
        if len(columns) > MOST_COLUMNS:
            raise ValueError(f"{len(columns)} columns; at most {MOST_COLUMNS} are supported")
        return cls(columns)

    def expressions(self) -> list[Column]:
        def part(c: str, value: str | None) -> Column:
            x = F.col(f"`{c}`")
            return x.cast("double") if value is None else F.when(x == value, 1.0).when(x.isNotNull(), 0.0)
        return [reduce(lambda a, b: a * b, [part(*p) for p in parts]) for parts in self.columns.values()]

    def assemble(self, df: DataFrame, out: str = "features") -> DataFrame:
        """``df`` with the row's design vector, stored sparsely where most entries are 0.

        Levels that were not there when fitting are 0 everywhere; rows with a null are left out."""
        names = [f"_d{i}" for i in range(len(self.columns))]
        wide = df.select("*", *[e.alias(n) for n, e in zip(names, self.expressions())])
        return VectorAssembler(inputCols=names, outputCol=out, handleInvalid="skip").transform(wide).drop(*names)

    def moments(self, df: DataFrame, target: str) -> Moments:
        """Moments of all design columns and the target, over rows without nulls, from two passes."""
        names = [f"_d{i}" for i in range(len(self.columns))]
        wide = df.select(F.lit(0).alias("_all"), *[e.alias(n) for n, e in zip(names, self.expressions())], F.col(f"`{target}`").cast("double").alias("_y")).na.drop()
        row = wide.agg(*[F.avg(c) for c in [*names, "_y"]]).first()
        centre = np.array([c or 0.0 for c in row])
        found = grouped_moments(wide, [*names, "_y"], "_all", lambda x: x - centre, [*self.columns, target])
        if 0 not in found:
            raise ValueError("no rows without nulls")
        m = found[0]
        m.means = m.means + centre
        return m
