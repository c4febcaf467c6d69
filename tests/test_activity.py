"""Host concentration and user activity on hand-worked rows."""

from datetime import date

from quarry.plans import listings, movies
from quarry.sources.tables import SCHEMAS


def test_host_bands(spark, tmp_path):
    hosts = [1] * 4 + [2] * 3 + [3, 4]
    rows = [{"listing_id": i, "host_id": h} for i, h in enumerate(hosts)]
    spark.createDataFrame(rows, SCHEMAS["listings"]).write.parquet(f"{tmp_path}/listings.parquet")
    got = sorted(map(tuple, listings.listing_host_concentration(spark, str(tmp_path)).collect()))
    assert got == [(1, 1, 2, 2, 2 / 9), (2, 3, 1, 3, 3 / 9), (4, 7, 1, 4, 4 / 9)]


def test_user_activity(spark, tmp_path):
    day = 86400
    rows = [(1, 7, 4.0, 10 * day), (1, 7, 4.0, 10 * day), (1, 8, 3.0, 13 * day - 1), (1, 9, 5.5, 99 * day), (2, 7, 1.0, 5 * day), (3, 7, None, day)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long").write.parquet(f"{tmp_path}/ratings.parquet")
    got = sorted(map(tuple, movies.rating_user_activity(spark, str(tmp_path)).collect()))
    assert got == [(1, 2, date(1970, 1, 11), date(1970, 1, 13), 2), (2, 1, date(1970, 1, 6), date(1970, 1, 6), 0)]
