"""Session-level helpers: the shared work folder and output locations.

Every job that writes a table, a checkpoint or stream state writes it below the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting points at
shared storage, so written tables survive the loss of any executor.  Without the
setting, a folder below the session's warehouse is used, which executors share too.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Base folder for written tables and stream checkpoints."""
    base = spark.sparkContext.getConf().get(_CONF_KEY, None)
    if not base:
        try:
            base = spark.conf.get(_CONF_KEY)
        except Exception:
            base = None
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/quarry-work"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def _join(base: str, *parts: str) -> str:
    return "/".join([base, *parts])


def output_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Stable location of a job's output for a given input folder.

    The same job over the same input always writes to the same place, so a
    rerun overwrites its previous result instead of adding to it.  The path
    carries the library version, so state written by an older layout (a stream
    checkpoint, a partitioned table) is never resumed by newer code.
    """
    from quarry import __version__
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12] if "://" not in source \
        else hashlib.sha1(source.encode()).hexdigest()[:12]
    return _join(work_dir(spark), "quarry", f"v{__version__}", job, digest, *parts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared work folder for an intermediate table of this run."""
    import uuid
    return _join(work_dir(spark), "quarry", "scratch", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the table, so a lost executor costs a reread and no recomputation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_key(*frames) -> str:
    """Order-independent fingerprint of table contents: row count and the sum of a
    64-bit hash of every row, per table (one small aggregate each)."""
    from pyspark.sql import functions as F
    parts = []
    for df in frames:
        row = df.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{row['n']}:{row['h']}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]


def reuse_or_write(spark: SparkSession, path: str, build):
    """The committed table at ``path`` if one exists, else ``build()`` written there.

    ``path`` must name the content it holds (for example through ``content_key``),
    so an existing table is always the right one."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.text(f"{path}/_SUCCESS").count()
        return spark.read.parquet(path)
    except AnalysisException:
        pass
    build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
