import pytest
from pyspark.sql import functions as F

from quarry.plans import movies
from tests.oracle import assert_same

CASES = [
    (movies.movie_rating_stats, movies.MOVIE_RATING_STATS_SQL),
    (movies.rating_value_counts, movies.RATING_VALUE_COUNTS_SQL),
    (movies.rating_modes, movies.RATING_MODES_SQL),
    (movies.rating_range_check, movies.RATING_RANGE_CHECK_SQL),
    (movies.rating_histogram, movies.RATING_HISTOGRAM_SQL),
    (movies.rating_box_stats, movies.RATING_BOX_STATS_SQL),
    (movies.top_tags, movies.TOP_TAGS_SQL),
    (movies.movie_tag_join, movies.MOVIE_TAG_JOIN_SQL),
    (movies.rated_and_tagged_movies, movies.RATED_AND_TAGGED_MOVIES_SQL),
    (movies.genre_rating_summary, movies.GENRE_RATING_SUMMARY_SQL),
    (movies.top_rated_movies, movies.TOP_RATED_MOVIES_SQL),
    (movies.ratings_load, movies.RATINGS_LOAD_SQL),
    (movies.movie_tags_load, movies.MOVIE_TAGS_LOAD_SQL),
    (movies.rating_time_split, movies.RATING_TIME_SPLIT_SQL),
    (movies.rating_milestones, movies.RATING_MILESTONES_SQL),
    (movies.rating_time_percentiles, movies.RATING_TIME_PERCENTILES_SQL),
    (movies.latest_ratings, movies.LATEST_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root)


def test_ratings_load_partitions_everything(spark, data_root):
    root = f"{data_root}/odd"
    raw = spark.read.parquet(f"{root}/ratings.parquet")
    n_clean = movies.ratings_load(spark, root).count()
    n_bad = movies.quarantined_ratings(raw).count()
    valid = raw.where(movies.rating_problem().isNull())
    assert n_bad + valid.count() == raw.count()
    assert n_clean == valid.distinct().count()
    # A rerun over the same input adds no rows.
    assert movies.ratings_load(spark, root).count() == n_clean


def test_catalog_genres(spark):
    df = spark.createDataFrame([(1, "A (1999)", "Comedy|Drama"), (2, "B", "(no genres listed)")],
                               "movie_id long, title string, genres string")
    got = {r.movie_id: r.g for r in df.select("movie_id", movies.genre_list(df.genres).alias("g")).collect()}
    assert got == {1: ["Comedy", "Drama"], 2: []}


def test_approx_quantiles_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    approx = movies.movie_rating_quantiles_approx(spark, root).toPandas().set_index("movie_id")
    valid = movies.valid_ratings(spark.read.parquet(f"{root}/ratings.parquet")).toPandas()
    import math
    for mid, grp in valid.groupby("movie_id"):
        xs = sorted(grp["rating"])
        n = len(xs)
        for p, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            v = approx.loc[mid, col]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_raters_close(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = movies.distinct_raters_approx(spark, root).toPandas().set_index("movie_id")
    valid = movies.valid_ratings(spark.read.parquet(f"{root}/ratings.parquet")).toPandas()
    exact = valid.groupby("movie_id")["user_id"].nunique()
    for mid, e in exact.items():
        a = got.loc[mid, "approx_users"]
        assert abs(a - e) <= 0.1 * e
        if e == 1:
            assert a == 1


def test_rating_load_has_a_range_for_every_so_many_rows(spark):
    raw = spark.range(1000).selectExpr("id AS user_id", "id % 7 AS movie_id", "1.0D + id % 5 AS rating", "1000000000 + id * 50000 AS rated_at")
    clean = movies.clean_ratings(raw, rows_per_task=20)
    assert clean.count() == 1000
    assert clean.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 60


def test_movies_with_few_raters_need_no_full_registers(spark, data_root):
    plan = movies.distinct_raters_approx(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
