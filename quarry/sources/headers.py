"""Usable, unique column names for raw exports with blank, repeated or punctuated headers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame


def repair_names(names: Sequence[str | None]) -> list[str]:
    """Blank headers become ``X``; any character other than a letter, digit or
    underscore becomes ``_``; a leading digit gets an ``X`` prefix; names that
    repeat (ignoring case, as Spark resolves them) get ``_1``, ``_2``, ... in
    order of appearance."""
    out: list[str] = []
    seen: set[str] = set()
    for raw in names:
        base = (raw or "").strip()
        base = re.sub(r"[^0-9A-Za-z_]", "_", base)
        if not base or base.strip("_") == "":
            base = "X"
        if base[0].isdigit():
            base = "X" + base
        name, i = base, 0
        while name.lower() in seen:
            i += 1
            name = f"{base}_{i}"
        seen.add(name.lower())
        out.append(name)
    return out


def with_repaired_names(df: DataFrame) -> DataFrame:
    return df.toDF(*repair_names(df.columns))
