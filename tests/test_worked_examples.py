"""Jobs on hand-worked rows."""

import math

import pytest

from quarry.operators.arrays import standardized_positions
from quarry.operators.regression import simple_fit_stats, simple_fit_sums
from quarry.plans import listings, movies, programme
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.tables import SCHEMAS
from tests.oracle import assert_same


def stored(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_activity_log_and_merged_movies(spark, tmp_path):
    folder = str(tmp_path)
    stored(spark, folder, "movies", [(5, " The Fox (1990)", "Drama|Comedy"), (2, "the fox (1990) ", "Action|Drama"), (2, "the fox (1990) ", "Action|Drama"),
                                     (7, " ", "(no genres listed)"), (8, None, "War")])
    stored(spark, folder, "ratings", [dict(user_id=1, movie_id=m, rating=r, rated_at=t) for m, r, t in
                                      [(5, 4.0, 10), (5, 4.0, 10), (2, 1.0, 11), (2, 9.0, 12), (99, 3.0, 13)]])
    stored(spark, folder, "movie_tags", [dict(user_id=1, movie_id=5, tag=" Été", tagged_at=10), dict(user_id=1, movie_id=5, tag=None, tagged_at=10)])
    merged = sorted(map(tuple, movies.movie_duplicate_merge(spark, folder).collect()))
    assert merged == [(2, "the fox (1990) ", [2, 5], ["Action", "Comedy", "Drama"], 2, 2.5), (7, " ", [7], [], 0, None), (8, None, [8], ["War"], 0, None)]
    log = movies.movie_activity_log(spark, folder).collect()
    assert sorted((r.movie_id, r.kind, r.rating, r.tag) for r in log) == [(2, "rating", 1.0, None), (5, "rating", 4.0, None), (5, "tag", None, " Été"), (99, "rating", 3.0, None)]


def test_top_rated_movies_finds_a_qualifying_movie(spark, tmp_path):
    folder = str(tmp_path)
    stored(spark, folder, "movies", [(1, "Good", "Comedy"), (2, "Poor", "Comedy")])
    stored(spark, folder, "ratings", [dict(user_id=u, movie_id=m, rating=5.0 if m == 1 else 1.0, rated_at=u + 1) for u in range(300) for m in (1, 2)])
    assert [(r.movie_id, r.avg_rating, r.n_ratings) for r in movies.top_rated_movies(spark, folder).collect()] == [(1, 5.0, 300)]


def test_neighbourhood_prices(spark, tmp_path, data_root):
    rows = [("Old Town ", "Private room", p) for p in (10.0, 20.0, 90.0)] + [("OLD TOWN", "Private room", 0.0), (" ", "Private room", 5.0), ("Hill", "Shared room", math.nan)]
    stored(spark, str(tmp_path), "listings", [dict(listing_id=i, neighbourhood=n, room_type=t, price=p) for i, (n, t, p) in enumerate(rows)])
    assert list(map(tuple, listings.neighbourhood_price_guide(spark, str(tmp_path)).collect())) == [("old town", "Private room", 4, 30.0, 15.0)]
    for folder in ("sf0.001", "odd"):
        path = f"{data_root}/{folder}"
        assert_same(listings.neighbourhood_price_guide(spark, path), listings.NEIGHBOURHOOD_PRICE_GUIDE_SQL, path)


def test_score_change(spark, tmp_path):
    before_after = [("10", "12"), ("10", "13"), ("10", "17"), ("10", "n/a")]
    stored(spark, str(tmp_path), "survey_responses", [dict(name=str(i), first_attended="01/01/2015", rosenberg_base=b, rosenberg_2nd=a) for i, (b, a) in enumerate(before_after)])
    stored(spark, str(tmp_path), "attendance", [dict(name=str(i), first_attended="01/01/2015", number_attended=1, hours_attended="1:00:00") for i in range(4)])
    got = {r.measure: r for r in programme.programme_score_change(spark, str(tmp_path)).collect()}
    assert set(got) == set(programme.SCORES)
    r = got["rosenberg"]
    assert (r.n, r.mean_before, r.mean_after, r.mean_change) == (3, 10.0, 14.0, 4.0)
    assert r.sd_change == pytest.approx(math.sqrt(7)) and r.t == pytest.approx(4 / math.sqrt(7 / 3))
    assert r.p_value == pytest.approx(0.1197, abs=1e-3)
    assert got["star"].n == 0 and got["star"].t is None


def test_constant_outcome_has_a_flat_line(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("a", 2.0, 5.0), ("a", 4.0, 5.0), ("b", 3.0, 1.0), ("b", 3.0, 2.0), ("b", 3.0, 4.0)], "g string, x double, y double")
    sums = simple_fit_sums(df, ["g"])
    flat = {r.g: r for r in simple_fit_stats(sums, fit_constant_outcome=True).collect()}
    assert (flat["a"].slope, flat["a"].intercept, flat["a"].rss, flat["a"].r2) == (0.0, 5.0, 0.0, None)
    assert flat["b"].slope is None
    assert all(r.slope is None for r in simple_fit_stats(sums).collect())


def test_standardized_positions(spark):
    rows = [(1, [1.0, 7.0, 2.0]), (2, [3.0, 7.0]), (3, [5.0, None]), (4, [math.inf]), (5, []), (6, None)]
    got = dict(map(tuple, standardized_positions(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v").collect()))
    assert got == {1: [-1.0, None, None], 2: [0.0, None], 3: [1.0, None], 4: [None], 5: [], 6: None}


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = [(" a ", "x,\"y\""), ("", None), ("é\nb", " ")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, f"{tmp_path}/out")
    assert sorted(map(str, read_csv(spark, f"{tmp_path}/out", df.schema).collect())) == sorted(map(str, df.collect()))
