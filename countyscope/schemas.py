"""Declared schemas of the input tables and of the records inside landed deliveries."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from countyscope.domain import AGE_BAND_CODES


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


ESTIMATE_RECORD_SCHEMA = StructType(
    _make_fields(IntegerType(), "year")
    + _make_fields(
        StringType(),
        "stateabbr",
        "statedesc",
        "locationname",
        "locationid",
        "datasource",
    )
    + _make_fields(StringType(), "category", "categoryid", "measure", "measureid")
    + _make_fields(
        StringType(), "short_question_text", "datavaluetypeid", "data_value_unit"
    )
    + _make_fields(
        DoubleType(), "data_value", "low_confidence_limit", "high_confidence_limit"
    )
    + _make_fields(DoubleType(), "totalpopulation", "totalpop18plus")
    + _make_fields(StringType(), "data_value_footnote")
)

CENSUS_RECORD_SCHEMA = StructType(
    _make_fields(StringType(), "fips", "name", "state", "county")
    + _make_fields(
        DoubleType(), "total_population", "median_age", "median_household_income"
    )
    + _make_fields(DoubleType(), "pct_uninsured", "pct_65_plus", "pct_below_poverty")
    + _make_fields(DoubleType(), "pct_white", "pct_black", "pct_asian", "pct_hispanic")
    + _make_fields(
        DoubleType(), "pop_white_alone", "pop_black_alone", "pop_asian_alone"
    )
    + _make_fields(DoubleType(), "pop_hispanic_latino", *AGE_BAND_CODES)
    + _make_fields(DoubleType(), "poverty_universe", "pop_below_poverty", "pop_65_plus")
)

_LOADED_ESTIMATES_SCHEMA = StructType(
    _make_fields(LongType(), "row_id")
    + _make_fields(TimestampNTZType(), "updated_at")
    + ESTIMATE_RECORD_SCHEMA.fields
)

INPUT_TABLE_SCHEMAS = {
    "places_county": _LOADED_ESTIMATES_SCHEMA,
    "places_age_adjusted": _LOADED_ESTIMATES_SCHEMA,
    "county_adjacency": StructType(
        _make_fields(LongType(), "pair_id")
        + _make_fields(StringType(), "county_fips", "neighbour_fips")
    ),
    "acs_county": CENSUS_RECORD_SCHEMA,
    "places_pages": StructType(
        _make_fields(LongType(), "page_id", "pull_id", "page_offset")
        + _make_fields(IntegerType(), "page_limit", "http_status")
        + _make_fields(TimestampNTZType(), "fetched_at")
        + _make_fields(StringType(), "body")
    ),
    "acs_responses": StructType(
        _make_fields(LongType(), "response_id")
        + _make_fields(StringType(), "endpoint")
        + _make_fields(IntegerType(), "http_status")
        + _make_fields(TimestampNTZType(), "fetched_at")
        + _make_fields(StringType(), "body")
    ),
    "csv_files": StructType(
        _make_fields(LongType(), "file_id")
        + _make_fields(StringType(), "dataset")
        + _make_fields(TimestampNTZType(), "written_at")
        + _make_fields(StringType(), "csv_text")
    ),
    "measure_catalog": StructType(
        _make_fields(StringType(), "measure_id", "measure_name", "measure_category")
        + _make_fields(IntegerType(), "survey_year")
    ),
}

# Columns that a raw table must have, although their values may be null.
REQUIRED_COLUMNS = {
    "places_county": (
        "year",
        "stateabbr",
        "locationid",
        "category",
        "measureid",
        "datavaluetypeid",
        "data_value",
    ),
    "acs_county": (
        "fips",
        "name",
        "total_population",
        "median_household_income",
        "pct_uninsured",
        "pct_65_plus",
        "pct_below_poverty",
    ),
}

# The county key of each raw table, and the value column used to reconcile its loads.
KEY_COLUMN = {"places_county": "locationid", "acs_county": "fips"}
VALUE_COLUMN = {"places_county": "data_value", "acs_county": "median_household_income"}
