"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps every job's
plan stable, lets Parquet prune columns at the scan and fails fast when an
export changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

# Names of the numeric text columns of the yearly country export, in file order.
PANEL_TEXT_COLUMNS = [
    "gdp_pc", "gdp_pc_growth", "pop", "pop_growth", "unem", "trade", "tax", "gini",
    "poverty", "income_high20", "income_third20", "income_fourth20", "income_low20",
]

# Score columns of the programme survey export, in file order.
SURVEY_SCORE_COLUMNS = [
    "rosenberg_base", "rosenberg_2nd", "rosenberg_2diff", "rosenberg_3rd", "rosenberg_3diff",
    "outcome_makebase", "outcome_make2nd", "outcome_hopebase", "outcome_hope2nd",
    "outcome_wellbase", "outcome_well2nd", "outcome_edubase", "outcome_edu2nd",
    "outcome_combase", "outcome_com2nd", "outcome_chobase", "outcome_cho2nd",
    "outcome_start", "outcome_final", "outcome_diff", "outcomes", "qualifications",
]

SCHEMAS: dict[str, StructType] = {
    "movies": _schema(("movie_id", L), ("title", S), ("genres", S)),
    "ratings": _schema(("user_id", L), ("movie_id", L), ("rating", D), ("rated_at", L)),
    "movie_tags": _schema(("user_id", L), ("movie_id", L), ("tag", S), ("tagged_at", L)),
    "indicators": _schema(
        ("country_name", S), ("country_code", S), ("indicator_name", S),
        ("indicator_code", S), ("year", I), ("value", D),
    ),
    "country_panel": _schema(
        ("time", I), ("time_code", S), ("country_name", S), ("country_code", S),
        *[(c, S) for c in PANEL_TEXT_COLUMNS],
    ),
    "speeches": _schema(("file_name", S), ("text", S)),
    "agenda_records": _schema(
        ("record_id", L), ("source", S), ("year", I), ("major_topic", I),
        ("subtopic", I), ("title", S),
    ),
    "homes": _schema(
        ("id", L), ("sale_price", D), ("lot_area", L), ("year_built", I),
        ("first_flr_sf", L), ("second_flr_sf", L), ("full_bath", I),
        ("bedroom_abv_gr", I), ("tot_rms_abv_grd", I), ("overall_qual", I),
        ("lot_frontage", D), ("garage_yr_blt", D), ("mas_vnr_area", D),
        ("ms_zoning", S), ("neighborhood", S), ("house_style", S), ("roof_style", S),
        ("exterior", S), ("street_address", S), ("sale_condition", S),
    ),
    "listings": _schema(
        ("listing_id", L), ("host_id", L), ("neighbourhood", S), ("property_type", S),
        ("room_type", S), ("price", D), ("bathrooms", D), ("bedrooms", D), ("beds", D),
        ("cleaning_fee", D), ("security_deposit", D),
    ),
    "survey_responses": _schema(
        ("name", S), ("age", S), ("gender", S), ("ethnicity", S), ("first_attended", S),
        *[(c, S) for c in SURVEY_SCORE_COLUMNS],
    ),
    "attendance": _schema(
        ("name", S), ("first_attended", S), ("number_attended", I), ("hours_attended", S),
    ),
    "embeddings": _schema(("vec_id", L), ("embedding", ArrayType(FloatType())), ("label", I)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
