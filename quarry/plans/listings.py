"""Short-let listings: gap filling, null profile and chart counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.stats import null_profile
from quarry.session import output_path
from quarry.sources.tables import read_table
from quarry.sources.writers import write_table

ZERO_FILLED = ["bathrooms", "bedrooms", "beds", "cleaning_fee"]


def _listings(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "listings")


def fill_listing_gaps(listings: DataFrame) -> DataFrame:
    """Null bathrooms, bedrooms, beds and cleaning fee become 0; the deposit stays."""
    return listings.na.fill(0.0, subset=ZERO_FILLED)


def listing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = write_table(fill_listing_gaps(_listings(spark, tables_dir)),
                         output_path(spark, "listing_prices", tables_dir, "listings_filled"))
    return (filled.where(F.col("neighbourhood").isNotNull())
            .groupBy("neighbourhood", "price").agg(F.count(F.lit(1)).alias("n")))


def listing_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _listings(spark, tables_dir)
    before = null_profile(df, {c: F.col(c).isNull() for c in df.columns})
    filled = fill_listing_gaps(df)
    after = null_profile(filled, {c: F.col(c).isNull() for c in df.columns}) \
        .withColumnRenamed("n_missing", "n_missing_after")
    return before.join(after.drop("column"), "pos").orderBy("pos").select("column", "n_missing", "n_missing_after")


def listing_price_histogram(spark: SparkSession, tables_dir: str, width: float = 25.0) -> DataFrame:
    df = _listings(spark, tables_dir).where(F.col("neighbourhood").isNotNull() & F.col("price").isNotNull())
    center = F.lit(width) * F.ceil(F.col("price") / F.lit(width) - F.lit(0.5))
    return df.groupBy("neighbourhood", center.cast("double").alias("bin_center")).agg(F.count(F.lit(1)).alias("n"))


def listing_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = fill_listing_gaps(_listings(spark, tables_dir))
    return df.groupBy("property_type", "bedrooms", "bathrooms").agg(F.count(F.lit(1)).alias("n"))


def listing_host_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated hosting is: hosts and listings by the host's number of listings, in bands
    1, 2 to 3, 4 to 7 and so on."""
    hosts = _listings(spark, tables_dir).groupBy("host_id").agg(F.count(F.lit(1)).alias("size"))
    low = F.expr("shiftleft(1L, length(bin(size)) - 1)")
    bands = hosts.groupBy(low.alias("min_listings")).agg(F.count(F.lit(1)).alias("n_hosts"), F.sum("size").alias("n_listings"))
    total = hosts.agg(F.sum("size").alias("total"))
    return bands.crossJoin(F.broadcast(total)).select(  # one row
        "min_listings", (2 * F.col("min_listings") - 1).alias("max_listings"), "n_hosts", "n_listings",
        (F.col("n_listings") / F.col("total")).alias("listing_share"))


def neighbourhood_price_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a night costs in each neighbourhood by room type.  Neighbourhoods are the same when only
    case or outer spaces differ.  Rows are counted per price first, so the median of a large
    neighbourhood merges its distinct prices only."""
    name = F.lower(F.trim("neighbourhood"))
    priced = _listings(spark, tables_dir).where((name != "") & (F.abs("price") < float("inf")))
    prices = priced.groupBy(name.alias("neighbourhood"), "room_type", "price").agg(F.count(F.lit(1)).alias("n"))
    return prices.groupBy("neighbourhood", "room_type").agg(
        F.sum("n").alias("n_listings"), (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("mean_price"),
        F.percentile("price", 0.5, F.col("n")).alias("median_price"))


NEIGHBOURHOOD_PRICE_GUIDE_SQL = """
SELECT lower(trim(neighbourhood)) AS neighbourhood, room_type, count(*) AS n_listings, avg(price) AS mean_price,
  median(price) AS median_price
FROM listings WHERE trim(neighbourhood) <> '' AND isfinite(price) GROUP BY 1, 2
"""

# DuckDB statements of the listing jobs, over a view named listings.
LISTING_PRICES_SQL = """
SELECT neighbourhood, price, count(*) AS n FROM listings WHERE neighbourhood IS NOT NULL GROUP BY 1, 2
"""

LISTING_PRICE_HISTOGRAM_SQL = """
SELECT neighbourhood, CAST(25 * ceil(price / 25.0 - 0.5) AS DOUBLE) AS bin_center, count(*) AS n
FROM listings WHERE neighbourhood IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
"""

LISTING_POINT_COUNTS_SQL = """
SELECT property_type, coalesce(bedrooms, 0.0) AS bedrooms, coalesce(bathrooms, 0.0) AS bathrooms, count(*) AS n
FROM listings GROUP BY 1, 2, 3
"""

LISTING_NULL_PROFILE_SQL = """
WITH c AS (SELECT 0 AS pos, 'listing_id' AS name, count(*) FILTER (WHERE listing_id IS NULL) AS n FROM listings
  UNION ALL SELECT 1, 'host_id', count(*) FILTER (WHERE host_id IS NULL) FROM listings
  UNION ALL SELECT 2, 'neighbourhood', count(*) FILTER (WHERE neighbourhood IS NULL) FROM listings
  UNION ALL SELECT 3, 'property_type', count(*) FILTER (WHERE property_type IS NULL) FROM listings
  UNION ALL SELECT 4, 'room_type', count(*) FILTER (WHERE room_type IS NULL) FROM listings
  UNION ALL SELECT 5, 'price', count(*) FILTER (WHERE price IS NULL) FROM listings
  UNION ALL SELECT 6, 'bathrooms', count(*) FILTER (WHERE bathrooms IS NULL) FROM listings
  UNION ALL SELECT 7, 'bedrooms', count(*) FILTER (WHERE bedrooms IS NULL) FROM listings
  UNION ALL SELECT 8, 'beds', count(*) FILTER (WHERE beds IS NULL) FROM listings
  UNION ALL SELECT 9, 'cleaning_fee', count(*) FILTER (WHERE cleaning_fee IS NULL) FROM listings
  UNION ALL SELECT 10, 'security_deposit', count(*) FILTER (WHERE security_deposit IS NULL) FROM listings),
a AS (SELECT *, CASE WHEN name IN ('bathrooms', 'bedrooms', 'beds', 'cleaning_fee') THEN 0 ELSE n END AS n2 FROM c)
SELECT name AS "column", n AS n_missing, n2 AS n_missing_after FROM a
UNION ALL SELECT '*', sum(n)::BIGINT, sum(n2)::BIGINT FROM a
"""
