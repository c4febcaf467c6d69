"""The incremental jobs: clean ratings, per-movie and per-day rating statistics,
per-movie tag counts, agenda topic counts and speech dictionary counts.

De-duplication uses the streaming state store, keyed by the full row (or the
distinct value counted), so a repeat is dropped however late it arrives.  That
state grows with the number of distinct keys; on a cluster it belongs in the
RocksDB state store provider.  When the feed guarantees a lateness bound,
passing ``lateness`` (for example ``"46 days"`` for rows up to 45 days late)
adds an event-time watermark that lets the rating state be evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import epoch_to_timestamp, epoch_utc_date, epoch_utc_year
from quarry.functions.text import tokens
from quarry.plans.movies import RATING_COLUMNS, TAG_COLUMNS, rating_problem
from quarry.plans.speeches import TRADE_DICTIONARY
from quarry.functions.text import count_in
from quarry.session import output_path
from quarry.sources.corpus import parse_speech_names
from quarry.streaming.runner import complete_table_writer, run_available, table_stream

def _valid_ratings_stream(raw: DataFrame, lateness: str | None = None) -> DataFrame:
    """Valid rating rows, exact repeats dropped, with an event-time column."""
    valid = raw.select(*RATING_COLUMNS).where(rating_problem().isNull())
    timed = valid.withColumn("event_time", epoch_to_timestamp("rated_at"))
    if lateness:
        timed = timed.withWatermark("event_time", lateness)
    return timed.dropDuplicates(RATING_COLUMNS + ["event_time"])


def _paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    return output_path(spark, job, source, "table"), output_path(spark, job, source, "checkpoint")


def stream_clean_ratings(spark: SparkSession, source_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Appends clean, de-duplicated ratings to a table partitioned by rating_year and
    invalid rows (with a reason) to a quarantine; returns the clean table."""
    table, cp = _paths(spark, "ratings_stream_load", source_folder)
    quarantine, qcp = (output_path(spark, "ratings_stream_load", source_folder, "quarantine"),
                       output_path(spark, "ratings_stream_load", source_folder, "quarantine_checkpoint"))
    raw = table_stream(spark, source_folder, "ratings", files_per_batch)
    bad = raw.select(*RATING_COLUMNS, rating_problem().alias("reason")).where(F.col("reason").isNotNull())
    run_available(bad.writeStream.format("parquet").option("path", quarantine).option("checkpointLocation", qcp))
    clean = _valid_ratings_stream(raw).select(
        "user_id", "movie_id", "rating", F.col("event_time").alias("rated_at"),
        epoch_utc_year("rated_at").alias("rating_year"))
    run_available(clean.writeStream.format("parquet").partitionBy("rating_year")
                  .option("path", table).option("checkpointLocation", cp))
    return spark.read.parquet(table).select("user_id", "movie_id", "rating", "rated_at", "rating_year")


def stream_movie_rating_stats(spark: SparkSession, source_folder: str, files_per_batch: int | None = None
                              ) -> DataFrame:
    table, cp = _paths(spark, "rating_stream_movie_stats", source_folder)
    valid = _valid_ratings_stream(table_stream(spark, source_folder, "ratings", files_per_batch))
    agg = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total"),
                                        F.max("rated_at").alias("last_epoch"))
    run_available(agg.writeStream.outputMode("complete").foreachBatch(complete_table_writer(table))
                  .option("checkpointLocation", cp))
    return spark.read.parquet(table).select(
        "movie_id", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"),
        epoch_to_timestamp("last_epoch").alias("last_rated_at"))


def _daily_refresh(rows_path: str, table_path: str):
    """foreachBatch: store the batch's new rows by month, then recompute the months it
    touched from all stored rows of those months (exact distinct users per day).
    Files are keyed by batch id, so a replayed batch overwrites its own output."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = epoch_utc_date("rated_at")
        rows = batch.select("user_id", "rating", day.alias("day"), F.trunc(day, "MM").alias("month"))
        path = f"{rows_path}/batch={batch_id}"
        rows.write.mode("overwrite").partitionBy("month").parquet(path)
        # Read from the files, since using the batch again would run its stateful steps again.
        written = spark.read.schema(rows.schema).parquet(path)
        months = [r["month"] for r in written.select("month").distinct().collect()]  # bounded by the calendar
        if not months:
            return
        stored = spark.read.parquet(rows_path).where(F.col("month").isin(months))
        daily = stored.groupBy("month", "day").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                   F.count_distinct("user_id").alias("n_users"),
                                                   F.avg("rating").alias("avg_rating"))
        (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(table_path))
    return write


def stream_daily_rating_counts(spark: SparkSession, source_folder: str, files_per_batch: int | None = None
                               ) -> DataFrame:
    table, cp = _paths(spark, "rating_stream_daily_counts", source_folder)
    rows_path = output_path(spark, "rating_stream_daily_counts", source_folder, "rows")
    valid = _valid_ratings_stream(table_stream(spark, source_folder, "ratings", files_per_batch))
    run_available(valid.writeStream.foreachBatch(_daily_refresh(rows_path, table)).option("checkpointLocation", cp))
    return spark.read.parquet(table).select("day", "n_ratings", "n_users", "avg_rating")


def stream_tag_counts(spark: SparkSession, source_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Per movie: distinct complete tag rows, distinct taggers and distinct tag
    texts, each kept by its own de-duplicating stream and joined at read time."""
    parts = {}
    for name, keys in (("n_tags", TAG_COLUMNS), ("n_taggers", ["movie_id", "user_id"]),
                       ("n_distinct_tags", ["movie_id", "tag"])):
        table, cp = _paths(spark, f"tag_stream_movie_counts/{name}", source_folder)
        tags = table_stream(spark, source_folder, "movie_tags", files_per_batch).select(*TAG_COLUMNS).na.drop()
        counts = tags.select(*keys).dropDuplicates(keys).groupBy("movie_id").agg(F.count(F.lit(1)).alias(name))
        run_available(counts.writeStream.outputMode("complete").foreachBatch(complete_table_writer(table))
                      .option("checkpointLocation", cp))
        parts[name] = spark.read.parquet(table)
    return (parts["n_tags"].join(parts["n_taggers"], "movie_id").join(parts["n_distinct_tags"], "movie_id")
            .select("movie_id", "n_tags", "n_taggers", "n_distinct_tags"))


def stream_agenda_topic_counts(spark: SparkSession, source_folder: str, files_per_batch: int | None = None
                               ) -> DataFrame:
    table, cp = _paths(spark, "agenda_stream_topic_counts", source_folder)
    recs = table_stream(spark, source_folder, "agenda_records", files_per_batch)
    counts = (recs.select("record_id", "source", "year", "major_topic").dropDuplicates(["record_id"])
              .groupBy("source", "year", "major_topic").agg(F.count(F.lit(1)).alias("n")))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(complete_table_writer(table))
                  .option("checkpointLocation", cp))
    return spark.read.parquet(table).select("source", "year", "major_topic", "n")


def stream_speech_dictionary_counts(spark: SparkSession, source_folder: str, files_per_batch: int | None = None
                                    ) -> DataFrame:
    table, cp = _paths(spark, "speech_stream_dictionary_counts", source_folder)
    quarantine = output_path(spark, "speech_stream_dictionary_counts", source_folder, "quarantine")
    qcp = output_path(spark, "speech_stream_dictionary_counts", source_folder, "quarantine_checkpoint")
    files = table_stream(spark, source_folder, "speeches", files_per_batch)
    parsed = parse_speech_names(files)
    bad = parsed.where(~F.col("parsed")).select(F.col("doc_id").alias("file_name"), F.lit("bad_name").alias("reason"))
    run_available(bad.writeStream.format("parquet").option("path", quarantine).option("checkpointLocation", qcp))
    docs = parsed.where("parsed").dropDuplicates(["doc_id"])
    counts = (docs.select("country", "year", count_in(tokens("text"), TRADE_DICTIONARY).alias("m"))
              .groupBy("country", "year").agg(F.count(F.lit(1)).alias("n_speeches"),
                                              F.sum("m").cast("long").alias("trade_mentions")))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(complete_table_writer(table))
                  .option("checkpointLocation", cp))
    return spark.read.parquet(table).select("country", "year", "n_speeches", "trade_mentions")


# Registered entry points: the input folder is the tables folder itself.
def ratings_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_clean_ratings(spark, tables_dir)


def rating_stream_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_movie_rating_stats(spark, tables_dir)


def rating_stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_daily_rating_counts(spark, tables_dir)


def tag_stream_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_tag_counts(spark, tables_dir)


def agenda_stream_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_agenda_topic_counts(spark, tables_dir)


def speech_stream_dictionary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_speech_dictionary_counts(spark, tables_dir)
