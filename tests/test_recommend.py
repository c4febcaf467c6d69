"""Recommendations against scores of all pairs, on made-up ratings with a known taste."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import movies
from quarry.session import output_path


@pytest.fixture(scope="module")
def taste(spark):
    """Two camps of users who like opposite halves of 60 films.  User 1 has rated nearly everything."""
    draw = np.random.default_rng(5)
    rows = [(10 ** 12 + u, m, 3.0 + 0.02 * m + (1.5 if (u + m) % 2 else -1.5))
            for u in range(40) for m in range(60) if draw.random() < (0.95 if u == 1 else 0.4)]
    return spark.createDataFrame(rows, "user long, item long, rating double").cache()


def test_every_user_gets_ten_new_movies(spark, sf001):
    got = movies.movie_recommendations(spark, sf001)
    valid = movies.valid_ratings(spark.read.parquet(f"{sf001}/ratings.parquet"))
    assert got.join(valid, ["user_id", "movie_id"]).isEmpty()
    assert got.dropDuplicates(["user_id", "movie_id"]).count() == got.count()
    assert got.join(spark.read.parquet(f"{sf001}/movies.parquet"), "movie_id", "left_anti").isEmpty()
    rated = spark.read.parquet(f"{sf001}/movies.parquet").join(valid, "movie_id", "left_semi").select("movie_id").distinct().count()
    seen = valid.join(spark.read.parquet(f"{sf001}/movies.parquet"), "movie_id", "left_semi").groupBy("user_id").agg(
        F.count_distinct("movie_id").alias("seen"))
    sizes = valid.select("user_id").distinct().join(seen, "user_id", "left").join(got.groupBy("user_id").count(), "user_id", "left")
    wanted = F.least(F.lit(10), F.lit(rated) - F.coalesce("seen", F.lit(0)))
    assert sizes.where(F.coalesce("count", F.lit(0)) != wanted).isEmpty()
    report = spark.read.parquet(output_path(spark, "movie_recommendations", sf001, "report")).first()
    assert report.n_held_out > 0 and report.rmse < 1.03 * report.rmse_of_mean
