import pytest

from quarry.plans import listings
from tests.oracle import assert_same

CASES = [
    (listings.listing_prices, listings.LISTING_PRICES_SQL),
    (listings.listing_price_histogram, listings.LISTING_PRICE_HISTOGRAM_SQL),
    (listings.listing_point_counts, listings.LISTING_POINT_COUNTS_SQL),
    (listings.listing_null_profile, listings.LISTING_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root)


def test_price_counts_cover_every_listing(spark, data_root):
    root = f"{data_root}/odd"
    total = listings.listing_prices(spark, root).agg({"n": "sum"}).first()[0]
    raw = spark.read.parquet(f"{root}/listings.parquet")
    assert total == raw.where("neighbourhood is not null").count()
