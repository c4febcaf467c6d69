"""Movie catalogue, ratings and tags: loading, cleaning and rating statistics.

Valid ratings are rows with every field present, 0 < rating <= 5 and a positive
epoch time; exact repeated rows count once.  Aggregates over ratings run as a
uniform de-duplicating shuffle followed by a partially aggregated group-by, so
the hot movie (a tenth of all rows) is combined map-side and never lands whole
in one task.  Joins to the catalogue happen after aggregation, on one row per
movie.
"""

from __future__ import annotations

import math
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.cleaning import epoch_to_timestamp, epoch_utc_year
from quarry.functions.stats import sample_sd
from quarry.models.recommend import best_settings, best_unrated, fit_ratings
from quarry.operators.levels import factor_levels
from quarry.operators.positions import evenly_spaced, slice_rows, take_rows, with_positions
from quarry.operators.stats import box_stats, equal_width_histogram, modes
from quarry.session import output_path, stored
from quarry.sources.tables import read_table
from quarry.sources.writers import write_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
TAG_COLUMNS = ["user_id", "movie_id", "tag", "tagged_at"]
NO_GENRES = "(no genres listed)"


def rating_problem(c_user="user_id", c_movie="movie_id", c_rating="rating", c_time="rated_at") -> Column:
    """The first failing check of a rating row, or null for a valid row."""
    r, t = F.col(c_rating), F.col(c_time)
    any_null = F.col(c_user).isNull() | F.col(c_movie).isNull() | r.isNull() | t.isNull()
    return (F.when(any_null, F.lit("null_field"))
            .when(~((r > 0) & (r <= 5)), F.lit("rating_out_of_range"))
            .when(t <= 0, F.lit("bad_time")))


def is_valid_rating() -> Column:
    r, t = F.col("rating"), F.col("rated_at")
    return (F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & r.isNotNull()
            & t.isNotNull() & (r > 0) & (r <= 5) & (t > 0))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct valid rating rows (the four raw columns)."""
    return ratings.select(*RATING_COLUMNS).where(is_valid_rating()).distinct()


def complete_tags(tags: DataFrame) -> DataFrame:
    """Distinct tag rows with no null field."""
    return tags.select(*TAG_COLUMNS).na.drop(how="any").distinct()


def genre_list(genres: Column) -> Column:
    """Pipe-separated genres as an array in the given order; the no-genre marker gives []."""
    return F.when(genres == F.lit(NO_GENRES), F.array().cast("array<string>")) \
        .otherwise(F.split(genres, r"\|", -1))


def _ratings(spark, d):
    return read_table(spark, d, "ratings")


def _tags(spark, d):
    return read_table(spark, d, "movie_tags")


def _movies(spark, d):
    return read_table(spark, d, "movies")


# ---------------------------------------------------------------- loading jobs

def clean_ratings(raw: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Valid distinct ratings with event time and UTC year.

    Range partitioning on the event time does the de-duplication (rows equal in
    all four columns meet in one partition) and keeps each task's output to
    one or two years, so the partitioned write produces few files per year.
    The number of ranges follows the number of rows, so that the memory of a task
    does not depend on the size of the table."""
    problem = rating_problem()
    valid = raw.select(*RATING_COLUMNS).where(problem.isNull())
    ranges = max(8, math.ceil(raw.count() / rows_per_task))
    deduped = valid.repartitionByRange(ranges, "rated_at", "user_id", "movie_id", "rating").dropDuplicates()
    return deduped.select("user_id", "movie_id", "rating",
                          epoch_to_timestamp("rated_at").alias("rated_at"),
                          epoch_utc_year("rated_at").alias("rating_year"))


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Every invalid input row with its original columns and the first failing check."""
    problem = rating_problem()
    return raw.select(*RATING_COLUMNS, problem.alias("reason")).where(F.col("reason").isNotNull())


def ratings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings written as a table partitioned by rating_year; invalid rows
    go to a quarantine table with a reason.  Reruns overwrite both."""
    raw = _ratings(spark, tables_dir)
    write_table(quarantined_ratings(raw), output_path(spark, "ratings_load", tables_dir, "quarantine"))
    return write_table(clean_ratings(raw), output_path(spark, "ratings_load", tables_dir, "ratings"),
                       partition_by=["rating_year"])


def movie_tags_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, distinct tag rows with tag times; the count of dropped
    incomplete rows is written beside the table."""
    raw = _tags(spark, tables_dir).select(*TAG_COLUMNS)
    incomplete = raw.where(F.col("user_id").isNull() | F.col("movie_id").isNull()
                           | F.col("tag").isNull() | F.col("tagged_at").isNull())
    report = incomplete.agg(F.count(F.lit(1)).alias("dropped_incomplete_rows"))
    write_table(report, output_path(spark, "movie_tags_load", tables_dir, "report"))
    tags = complete_tags(raw).select("user_id", "movie_id", "tag",
                                     epoch_to_timestamp("tagged_at").alias("tagged_at"))
    return write_table(tags, output_path(spark, "movie_tags_load", tables_dir, "tags"))


def movie_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies = _movies(spark, tables_dir)
    out = movies.select("movie_id", "title", genre_list(F.col("genres")).alias("genres"))
    return write_table(out, output_path(spark, "movie_catalog_load", tables_dir, "movies"))


# ---------------------------------------------------------------- rating statistics

def per_movie_rating_stats(valid: DataFrame) -> DataFrame:
    return valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        sample_sd("rating").alias("sd_rating"))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_movie_rating_stats(valid_ratings(_ratings(spark, tables_dir)))


def rating_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movies and the span of UTC dates that each user rated on, to find heavy raters."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86400).cast("int"))
    users = (valid_ratings(_ratings(spark, tables_dir)).groupBy("user_id", "movie_id")
             .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_movies"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
    return users.withColumn("span_days", F.date_diff("last_day", "first_day"))


def rating_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _ratings(spark, tables_dir)
    return (raw.where(F.col("rating").isNotNull()).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("movie_id").alias("n_movies")))


def rating_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modes(valid_ratings(_ratings(spark, tables_dir)), ["movie_id"], "rating")


def rating_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = F.col("rating")
    return _ratings(spark, tables_dir).agg(
        F.coalesce(F.bool_or(r > 5), F.lit(False)).alias("any_above_5"),
        F.coalesce(F.bool_and(F.coalesce(r > 0, F.lit(False))), F.lit(True)).alias("all_above_0"),
        F.count(F.lit(1)).alias("n_rows"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return equal_width_histogram(valid_ratings(_ratings(spark, tables_dir)), "rating", 10)


def rating_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(valid_ratings(_ratings(spark, tables_dir)), "rating")


def movie_rating_quantiles_approx(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 1000) -> DataFrame:
    """Per-movie quartiles from a bounded sketch (relative rank error 1/accuracy)."""
    valid = valid_ratings(_ratings(spark, tables_dir))
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q"))
            .select("movie_id", "n_ratings", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def distinct_raters_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie, never above the exact
    number of distinct valid rows.

    The sketch of a movie with few raters lists them and is small.  Full registers for every
    movie, which ``approx_count_distinct`` keeps, would fill a task's memory."""
    valid = valid_ratings(_ratings(spark, tables_dir))
    # A sketch of 2 ** k registers has a relative standard error of 1.04 / sqrt(2 ** k).
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return (valid.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(registers))).alias("approx_users"))
            .select("movie_id", "n_ratings",
                    F.least(F.col("approx_users"), F.col("n_ratings")).alias("approx_users")))


# ---------------------------------------------------------------- catalogue joins

def top_rated_movies(spark: SparkSession, tables_dir: str, genre: str = "Comedy",
                     min_avg: float = 4.0) -> DataFrame:
    """Movies whose genres text contains ``genre`` with a mean valid rating >= min_avg.
    Ratings are aggregated per movie before the join."""
    per_movie = (valid_ratings(_ratings(spark, tables_dir)).groupBy("movie_id")
                 .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
                 .where(F.col("avg_rating") >= min_avg))
    movies = _movies(spark, tables_dir).where(F.col("genres").contains(genre))
    return movies.join(per_movie, "movie_id").select("movie_id", "title", "genres", "avg_rating", "n_ratings")


def genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    movie_genres = (_movies(spark, tables_dir)
                    .select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre")))
    per_movie = (valid_ratings(_ratings(spark, tables_dir)).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    joined = movie_genres.join(per_movie, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
        F.try_divide(F.sum("s"), F.sum("n").cast("double")).alias("avg_rating"))


def top_tags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    counts = complete_tags(_tags(spark, tables_dir)).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("tag")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("tag"))  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tag", "n")


@F.arrow_udf(StringType())
def plain_form(tags: pa.Array) -> pa.Array:
    """Tags without outer white space, case and accents."""
    def plain(tag: str) -> str:
        letters = (c for c in unicodedata.normalize("NFD", tag.strip().lower()) if unicodedata.category(c) != "Mn")
        return unicodedata.normalize("NFC", "".join(letters))
    return pa.array([None if t is None else plain(t) for t in tags.to_pylist()], pa.string())


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numbered entry per tag, with all its spellings merged and the most usual one named."""
    spellings = complete_tags(_tags(spark, tables_dir)).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    merged = (spellings.select(plain_form("tag").alias("plain"), "tag", "n").where("plain != ''").groupBy("plain").agg(
        F.min(F.struct((-F.col("n")).alias("rarity"), "tag")).getField("tag").alias("usual_spelling"),
        F.array_sort(F.collect_list("tag")).alias("spellings"), F.sum("n").alias("n")))
    merged = stored(merged, "tag-spellings")
    codes = factor_levels(merged, "plain")
    return merged.join(codes, F.col("plain") == F.col("level")).select("code", F.col("plain").alias("tag"), "usual_spelling", "spellings", "n")


def movie_tag_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete tag rows with their movie's title and genres.  The hot movie's
    tag partition is split by adaptive skew-join handling."""
    tags = complete_tags(_tags(spark, tables_dir))
    movies = _movies(spark, tables_dir)
    return tags.join(movies, "movie_id").select(
        "movie_id", "title", "genres", "user_id", "tag", epoch_to_timestamp("tagged_at").alias("tagged_at"))


def movie_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What users did with movies and when: ratings and tags in one log."""
    who = ["user_id", "movie_id"]
    rated = valid_ratings(_ratings(spark, tables_dir)).select(
        *who, epoch_to_timestamp("rated_at").alias("happened_at"), F.lit("rating").alias("kind"), "rating")
    tagged = complete_tags(_tags(spark, tables_dir)).select(
        *who, epoch_to_timestamp("tagged_at").alias("happened_at"), F.lit("tag").alias("kind"), "tag")
    return rated.unionByName(tagged, allowMissingColumns=True)


def movie_duplicate_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry for each movie that the catalogue lists under several ids, with genres and ratings pooled.

    Titles are the same when only case or outer spaces differ; movies without a title stay apart."""
    name = F.lower(F.trim(F.coalesce("title", F.lit(""))))
    movies = _movies(spark, tables_dir).withColumns({"name": name, "apart": F.when(name == "", F.col("movie_id"))})
    per_movie = (valid_ratings(_ratings(spark, tables_dir)).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    ids = movies.groupBy("name", "apart", "movie_id").agg(F.min("title").alias("title"), F.collect_set(genre_list(F.col("genres"))).alias("genres"))
    genres = F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("genres")))))
    return (ids.join(per_movie, "movie_id", "left").groupBy("name", "apart").agg(
        F.min("movie_id").alias("movie_id"), F.min_by("title", "movie_id").alias("title"),
        F.array_sort(F.collect_set("movie_id")).alias("movie_ids"), genres.alias("genres"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating"))
        .drop("name", "apart"))


def rated_and_tagged_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership of each movie id in the rated and tagged sets, by one union and
    one partially aggregated group-by.  Repeated rows change no flag, so they stay."""
    rated = (_ratings(spark, tables_dir).where(is_valid_rating()).select("movie_id")
             .withColumns({"rated": F.lit(True), "tagged": F.lit(False)}))
    tagged = (_tags(spark, tables_dir).select(*TAG_COLUMNS).na.drop().select("movie_id")
              .withColumns({"rated": F.lit(False), "tagged": F.lit(True)}))
    return rated.unionByName(tagged).groupBy("movie_id").agg(
        F.bool_or("rated").alias("rated"), F.bool_or("tagged").alias("tagged"))


TIME_ORDER = ["rated_at", "user_id", "movie_id", "rating"]
#: The first rating, the thousandth, the ten-thousandth and so on.
MILESTONES = [1] + [10 ** e for e in range(3, 13)]


def rating_time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings in time order: the first four fifths to learn from, the rest to test on."""
    numbered = with_positions(valid_ratings(_ratings(spark, tables_dir)), TIME_ORDER, "position", "n")
    part = F.when(F.col("position") <= F.floor(F.col("n") * 4 / 5), F.lit("train")).otherwise(F.lit("test"))
    return numbered.select("position", "user_id", "movie_id", "rating",
                           epoch_to_timestamp("rated_at").alias("rated_at"), part.alias("part"))


def rating_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings that were the first, thousandth, ten-thousandth, ... ever given."""
    rows = take_rows(valid_ratings(_ratings(spark, tables_dir)), TIME_ORDER, [m - 1 for m in MILESTONES])
    n_rating = F.element_at(F.array(*[F.lit(m).cast("long") for m in MILESTONES]), F.col("place"))
    return rows.select(n_rating.alias("n_rating"), "user_id", "movie_id", "rating",
                       epoch_to_timestamp("rated_at").alias("rated_at"))


def rating_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each hundredth of all ratings had been given, to see how activity grew."""
    rows = evenly_spaced(valid_ratings(_ratings(spark, tables_dir)), TIME_ORDER, 100, "percent")
    return rows.select("percent", F.col("position").alias("n_ratings"),
                       epoch_to_timestamp("rated_at").alias("reached_at"))


def latest_ratings(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The last ``n`` ratings, oldest first by ``position``, with their movie's title."""
    rows = slice_rows(valid_ratings(_ratings(spark, tables_dir)), TIME_ORDER, -n)
    return (rows.join(_movies(spark, tables_dir).select("movie_id", "title"), "movie_id", "left")
            .select("position", "user_id", "movie_id", "title", "rating", epoch_to_timestamp("rated_at").alias("rated_at")))


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` catalogue movies that each user has not rated and would probably rate highest.

    Someone who rated a movie several times counts with the mean.  Two tenths of the user and movie
    pairs are first held out: one to choose how far to trust single ratings, one to measure the
    error.  The report beside the result holds that error and the one of always predicting the
    mean.  The recommendations are then learned from all ratings."""
    valid = valid_ratings(_ratings(spark, tables_dir))
    ratings = stored(valid.groupBy(F.col("user_id").alias("user"), F.col("movie_id").alias("item")).agg(F.avg("rating").alias("rating")),
                     "ratings-per-pair")
    tenth = F.pmod(F.xxhash64("user", "item"), F.lit(10))
    penalty, damping = best_settings(ratings.where(tenth > 1), ratings.where(tenth == 1))
    trial = fit_ratings(ratings.where(tenth > 0), penalty=penalty, damping=damping)

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((F.col("rating") - prediction) ** 2))

    report = trial.predict(ratings.where(tenth == 0)).agg(
        F.count(F.lit(1)).alias("n_held_out"), rmse(F.col("prediction")).alias("rmse"), rmse(F.lit(trial.mean)).alias("rmse_of_mean"))
    write_table(report.withColumns({"penalty": F.lit(penalty), "damping": F.lit(damping)}),
                output_path(spark, "movie_recommendations", tables_dir, "report"))
    model = fit_ratings(ratings, penalty=penalty, damping=damping)
    best = best_unrated(model, ratings, _movies(spark, tables_dir).select(F.col("movie_id").alias("item")), k)
    return write_table(best.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("movie_id"),
                                   F.col("prediction").alias("predicted_rating")),
                       output_path(spark, "movie_recommendations", tables_dir, "recommendations"))


# DuckDB statements of what the rating jobs return, over views named after the raw tables.
_VALID_RATINGS_SQL = """(SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
    AND rating > 0 AND rating <= 5 AND rated_at > 0)"""
_COMPLETE_TAGS_SQL = """(SELECT DISTINCT user_id, movie_id, tag, tagged_at FROM movie_tags
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag IS NOT NULL AND tagged_at IS NOT NULL)"""

_NUMBERED_RATINGS_SQL = f"""(SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) AS p,
  count(*) OVER () AS n, make_timestamp(rated_at * 1000000) AS utc FROM {_VALID_RATINGS_SQL})"""

RATING_TIME_SPLIT_SQL = f"""
SELECT p AS position, user_id, movie_id, rating, utc AS rated_at,
  CASE WHEN p <= 4 * n // 5 THEN 'train' ELSE 'test' END AS part
FROM {_NUMBERED_RATINGS_SQL}
"""

RATING_MILESTONES_SQL = f"""
SELECT p AS n_rating, user_id, movie_id, rating, utc AS rated_at
FROM {_NUMBERED_RATINGS_SQL} WHERE p = 1 OR (p >= 1000 AND p = 10 ** round(log10(p)))
"""

RATING_TIME_PERCENTILES_SQL = f"""
SELECT k::INT AS percent, p AS n_ratings, utc AS reached_at
FROM {_NUMBERED_RATINGS_SQL} JOIN range(101) steps(k) ON p = greatest(1, (k * n + 99) // 100)
"""

LATEST_RATINGS_SQL = f"""
SELECT p - 1 AS position, user_id, r.movie_id, title, rating, utc AS rated_at
FROM {_NUMBERED_RATINGS_SQL} r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE p > n - 1000
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, min(rating) AS min_rating,
  max(rating) AS max_rating, CASE WHEN count(*) > 1 THEN stddev_samp(rating) END AS sd_rating
FROM {_VALID_RATINGS_SQL} GROUP BY movie_id
"""

RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

RATING_MODES_SQL = f"""
WITH c AS (SELECT movie_id, rating, count(*) AS n FROM {_VALID_RATINGS_SQL} GROUP BY 1, 2)
SELECT movie_id, rating, n FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.movie_id = c.movie_id)
"""

RATING_RANGE_CHECK_SQL = """
SELECT coalesce(bool_or(rating > 5), false) AS any_above_5,
  coalesce(bool_and(coalesce(rating > 0, false)), true) AS all_above_0, count(*) AS n_rows
FROM ratings
"""

RATING_HISTOGRAM_SQL = f"""
WITH v AS (SELECT rating AS x FROM {_VALID_RATINGS_SQL}),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM v),
s AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i)),
e AS (SELECT bin, lo + (bin - 1) * w AS lower,
        CASE WHEN bin = 10 THEN hi ELSE lo + bin * w END AS upper, w, lo FROM s, b WHERE lo IS NOT NULL)
SELECT e.bin, CASE WHEN w > 0 THEN lower ELSE e.lo END AS lower,
  CASE WHEN w > 0 THEN upper ELSE e.lo END AS upper,
  (SELECT count(*) FROM v WHERE (w = 0 AND e.bin = 1)
     OR (w > 0 AND x >= e.lower AND (x < e.lo + e.bin * w OR (e.bin = 10 AND x <= e.upper)))) AS n
FROM e
"""

RATING_BOX_STATS_SQL = f"""
WITH v AS (SELECT rating AS x FROM {_VALID_RATINGS_SQL}),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT (SELECT count(*) FROM v) AS n, q1, q2 AS median, q3,
  (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  (SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q
"""

TOP_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n FROM (
  SELECT tag, count(*) AS n FROM {_COMPLETE_TAGS_SQL} GROUP BY tag ORDER BY n DESC, tag LIMIT 10)
"""

MOVIE_TAG_JOIN_SQL = f"""
SELECT m.movie_id, m.title, m.genres, t.user_id, t.tag, make_timestamp(t.tagged_at * 1000000) AS tagged_at
FROM {_COMPLETE_TAGS_SQL} t JOIN movies m ON m.movie_id = t.movie_id
"""

RATED_AND_TAGGED_MOVIES_SQL = f"""
WITH r AS (SELECT DISTINCT movie_id FROM {_VALID_RATINGS_SQL}),
t AS (SELECT DISTINCT movie_id FROM {_COMPLETE_TAGS_SQL})
SELECT coalesce(r.movie_id, t.movie_id) AS movie_id, r.movie_id IS NOT NULL AS rated,
  t.movie_id IS NOT NULL AS tagged
FROM r FULL OUTER JOIN t ON r.movie_id = t.movie_id
"""

GENRE_RATING_SUMMARY_SQL = f"""
WITH g AS (SELECT movie_id, unnest(CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[]
                                       ELSE string_split(genres, '|') END) AS genre FROM movies),
p AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM {_VALID_RATINGS_SQL} GROUP BY movie_id)
SELECT genre, count(*) AS n_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings,
  sum(s) / NULLIF(sum(n), 0) AS avg_rating
FROM g LEFT JOIN p USING (movie_id) GROUP BY genre
"""

TOP_RATED_MOVIES_SQL = f"""
SELECT m.movie_id, m.title, m.genres, p.avg_rating, p.n_ratings FROM movies m JOIN (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM {_VALID_RATINGS_SQL}
  GROUP BY movie_id) p USING (movie_id)
WHERE contains(m.genres, 'Comedy') AND p.avg_rating >= 4.0
"""

RATINGS_LOAD_SQL = f"""
SELECT user_id, movie_id, rating, make_timestamp(rated_at * 1000000) AS rated_at,
  CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS rating_year
FROM {_VALID_RATINGS_SQL}
"""

MOVIE_TAGS_LOAD_SQL = f"""
SELECT user_id, movie_id, tag, make_timestamp(tagged_at * 1000000) AS tagged_at FROM {_COMPLETE_TAGS_SQL}
"""
