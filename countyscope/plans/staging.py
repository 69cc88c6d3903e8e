"""The staging and intermediate layers: cast and rename columns, and deduplicate by key.

Column conversions are SQL strings so that the DataFrame functions and catalog views can share them.
Decimal casts round a double's string representation half away from zero; integer casts round half
to even. NaN and out-of-range values become null. Strings are never trimmed or case-folded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.domain import CENSUS_YEAR, NATION_KEY
from countyscope.functions.keys import pad_or_truncate_key
from countyscope.operators.joins import CROWDED_KEY_ROWS
from countyscope.operators.latest import first_per_key, first_per_stored_key
from countyscope.operators.packing import NUMBERED_LABELS, LabelEncoder
from countyscope.settings import get_key_width
from countyscope.sources.tables import read_raw

ESTIMATE_KEY = ("county_fips", "measure_id")

# Columns that order the versions of a county, measure and year: for the loaded release, for
# fetched pages, and for any source.
LOADED_VERSION_COLUMNS = ("updated_at", "row_id")
PAGE_VERSION_COLUMNS = ("page_id", "record_no")
ALL_VERSION_COLUMNS = ("updated_at", "row_id", "page_id", "file_id", "record_no")

# Low-cardinality raw columns that describe the estimate type and tend to repeat in every county.
RAW_LABELS = (
    "measure",
    "short_question_text",
    "category",
    "categoryid",
    "datasource",
    "datavaluetypeid",
    "data_value_unit",
)


def _cast_decimal_sql(column: str, precision: int, scale: int = 2) -> str:
    return f"try_cast({column} AS decimal({precision},{scale}))"


def _cast_integer_sql(column: str) -> str:
    return f"try_cast(rint({column}) AS int)"


ESTIMATE_COLUMNS = {
    "county_fips": "county_fips",
    "county_name": "locationname",
    "state_abbr": "stateabbr",
    "state_name": "statedesc",
    "data_year": "year",
    "measure_category": "category",
    "category_id": "categoryid",
    "measure_name": "measure",
    "measure_id": "measureid",
    "measure_short": "short_question_text",
    "data_source": "datasource",
    "prevalence_pct": _cast_decimal_sql("data_value", 6),
    "ci_low": _cast_decimal_sql("low_confidence_limit", 6),
    "ci_high": _cast_decimal_sql("high_confidence_limit", 6),
    "value_unit": "data_value_unit",
    "value_type_id": "datavaluetypeid",
    "total_population": _cast_integer_sql("totalpopulation"),
    "population_18_plus": _cast_integer_sql("totalpop18plus"),
}

STAGED_LABELS = tuple(
    name
    for label in RAW_LABELS
    for name, source in ESTIMATE_COLUMNS.items()
    if source == label
)

# Placed last in shuffled rows, so that county-level values are contiguous and compress well.
_VARYING_WITHIN_COUNTY = ("measure_id", "prevalence_pct", "ci_low", "ci_high", "row_id")

_POPULATION_PCT_COLUMNS = ("pct_white", "pct_black", "pct_asian", "pct_hispanic")
_POPULATION_COUNT_COLUMNS = (
    "pop_white_alone",
    "pop_black_alone",
    "pop_asian_alone",
    "pop_hispanic_latino",
)

DEMOGRAPHIC_COLUMNS = {
    "county_fips": "county_fips",
    "county_name": "split_part(name, ', ', 1)",
    "state_name": "split_part(name, ', ', 2)",
    "state_fips": "state",
    "county_code": "county",
    "acs_year": str(CENSUS_YEAR),
    "total_population": _cast_integer_sql("total_population"),
    "median_age": _cast_decimal_sql("median_age", 5, 1),
    "median_household_income": _cast_integer_sql("median_household_income"),
    "pct_below_poverty": _cast_decimal_sql("pct_below_poverty", 5),
    "pct_uninsured": _cast_decimal_sql("pct_uninsured", 5),
    "pop_65_plus": _cast_integer_sql("pop_65_plus"),
    "pct_65_plus": _cast_decimal_sql("pct_65_plus", 5),
    **{name: _cast_decimal_sql(name, 5) for name in _POPULATION_PCT_COLUMNS},
    **{name: _cast_integer_sql(name) for name in _POPULATION_COUNT_COLUMNS},
}

_JOINED_ESTIMATE_COLUMNS = tuple(
    name
    for name in ESTIMATE_COLUMNS
    if name not in ("data_source", "value_unit", "value_type_id")
)
_JOINED_CENSUS_COLUMNS = (
    "median_age",
    "median_household_income",
    "pct_uninsured",
    "pct_65_plus",
    "pct_below_poverty",
    *_POPULATION_PCT_COLUMNS,
    *_POPULATION_COUNT_COLUMNS,
)


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def get_version_columns(raw: DataFrame) -> list[str]:
    """Return the version columns present in ``raw``."""
    return [column for column in ALL_VERSION_COLUMNS if column in raw.columns]


def version_desc_order(version_columns: Sequence[str]) -> list[Column]:
    """Return sort expressions that order versions within a year, latest first."""
    return [F.desc(column) for column in version_columns]


def year_version_desc_order(
    version_columns: Sequence[str], year: str = "data_year"
) -> list[Column]:
    """Return descending sort expressions for year (nulls first), then version."""
    return [F.desc_nulls_first(year), *version_desc_order(version_columns)]


def filter_county_rows(raw: DataFrame) -> DataFrame:
    """Drop national-level estimates and rows with a null location key."""
    return raw.filter(
        F.col("locationid") != NATION_KEY.zfill(get_key_width(raw.sparkSession))
    )


def _keyed(raw: DataFrame) -> DataFrame:
    key = pad_or_truncate_key(F.col("locationid"), get_key_width(raw.sparkSession))
    return filter_county_rows(raw).withColumn("county_fips", key)


def _select_staged_columns(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *_alias_expressions({name: ESTIMATE_COLUMNS[name] for name in columns}), *keep
    )


def convert_estimates(
    raw: DataFrame,
    keep: Sequence[str] = (),
    columns: Sequence[str] = tuple(ESTIMATE_COLUMNS),
) -> DataFrame:
    """Convert all raw county rows to the staging schema, retaining the raw columns in ``keep``."""
    return _select_staged_columns(_keyed(raw), keep, columns)


def stage_estimates(
    raw: DataFrame,
    keep: Sequence[str] = (),
    columns: Sequence[str] = tuple(ESTIMATE_COLUMNS),
) -> DataFrame:
    """Return the latest estimate per county and measure, even if its value is suppressed.

    The result has the staged ``columns`` followed by the raw columns in ``keep``. ``raw`` is
    scanned once; for a large table, :func:`stage_stored_estimates` shuffles far less data.
    """
    order_by = year_version_desc_order(get_version_columns(raw), year="year")
    latest = first_per_key(_keyed(raw), ["county_fips", "measureid"], order_by)
    return _select_staged_columns(latest, keep, columns)


def current_estimates(versions: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Deduplicate stored, staged rows to the first per county and measure, partitioned by county."""
    encoder = LabelEncoder(versions, STAGED_LABELS)
    latest = first_per_stored_key(encoder.pack(versions), ESTIMATE_KEY, order_by)
    return encoder.unpack(latest).select(*versions.columns)


def stage_stored_estimates(
    raw: DataFrame,
    keep: Sequence[str] = (),
    columns: Sequence[str] = tuple(ESTIMATE_COLUMNS),
) -> DataFrame:
    """Variant of :func:`stage_estimates` for tables whose keys and labels are cheap to pre-scan."""
    version_columns = get_version_columns(raw)
    staged = convert_estimates(raw, keep=list(dict.fromkeys([*version_columns, *keep])))
    unused = (name for name in STAGED_LABELS if name not in columns)
    return current_estimates(
        staged.drop(*unused), year_version_desc_order(version_columns)
    ).select(*columns, *keep)


def stage_demographics(raw: DataFrame) -> DataFrame:
    """Return one typed row per county, keeping the smallest raw key if padded keys collide."""
    keyed = raw.withColumn(
        "county_fips",
        pad_or_truncate_key(F.col("fips"), get_key_width(raw.sparkSession)),
    )
    deduplicated = first_per_key(keyed, ["county_fips"], [F.asc("fips")])
    return deduplicated.selectExpr(*_alias_expressions(DEMOGRAPHIC_COLUMNS))


def join_census(
    estimates: DataFrame, counties: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left-join census ``columns`` onto the estimates, flagging matches with ``has_acs_data``."""
    census = counties.select(
        "county_fips", *columns, F.col("county_fips").alias("_census_key")
    )
    return (
        estimates.join(census, "county_fips", "left")
        .withColumn("has_acs_data", F.col("_census_key").isNotNull())
        .drop("_census_key")
    )


def join_health_demographics(
    estimates: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Join staged estimates to county demographics, taking place names from the estimates."""
    health = estimates.select(*_JOINED_ESTIMATE_COLUMNS)
    return join_census(health, demographics, _JOINED_CENSUS_COLUMNS)


def read_estimates(
    spark: SparkSession, data_dir: str, measures: Sequence[str] | None = None
) -> DataFrame:
    """Read and stage the estimates in ``data_dir``, optionally filtered to ``measures``.

    A few measures make up a small fraction of each input split, so a single scan is cheapest.
    """
    raw = read_raw(spark, data_dir, "places_county")
    if measures is None:
        return stage_stored_estimates(raw)
    return stage_estimates(raw.filter(F.col("measureid").isin(*measures)))


def read_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the census demographics in ``data_dir``."""
    return stage_demographics(read_raw(spark, data_dir, "acs_county"))


def _first_per_key_sql(
    columns: Mapping[str, str], source_sql: str, keys: str, order_by: str
) -> str:
    return f"""
        SELECT {", ".join(_alias_expressions(columns))}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS place
            FROM ({source_sql})
        )
        WHERE place = 1
    """


def estimates_view_sql(
    raw_table: str, key_width: int, num_partitions: int | None = None
) -> str:
    """Return view SQL equivalent to :func:`stage_stored_estimates` for a raw table from any source.

    Rows are repartitioned by county into ``num_partitions`` partitions, defaulting to the reading
    session's shuffle partition count.
    """
    repartition_hint = (
        f"REPARTITION({num_partitions}, county_fips)"
        if num_partitions
        else "REPARTITION(county_fips)"
    )
    labels = ", ".join(STAGED_LABELS)
    non_label_columns = [
        name
        for name in (*ESTIMATE_COLUMNS, *ALL_VERSION_COLUMNS)
        if name not in STAGED_LABELS
    ]
    non_label_columns.sort(key=lambda name: name in _VARYING_WITHIN_COUNTY)
    output_columns = (
        f"labels.{name}" if name in STAGED_LABELS else name for name in ESTIMATE_COLUMNS
    )
    order_by = ", ".join(
        [
            "data_year DESC NULLS FIRST",
            *(f"{name} DESC" for name in ALL_VERSION_COLUMNS),
        ]
    )

    def join_skewed_keys_sql(how: str) -> str:
        join_clause = f"packed {how} JOIN crowded ON county_fips <=> crowded_key"
        return f"SELECT /*+ BROADCAST(crowded) */ * FROM {join_clause}"

    def deduplicate_sql(source_sql: str) -> str:
        columns = {
            name: name for name in (*non_label_columns, "label_no", "rare_labels")
        }
        return _first_per_key_sql(
            columns, source_sql, ", ".join(ESTIMATE_KEY), order_by
        )

    return f"""
        WITH versions AS (
            SELECT {", ".join([*_alias_expressions(ESTIMATE_COLUMNS), *ALL_VERSION_COLUMNS])}
            FROM (SELECT *, lpad(locationid, {key_width}, '0') AS county_fips FROM {raw_table})
            WHERE locationid <> '{NATION_KEY.zfill(key_width)}'
        ), frequent AS (
            SELECT {labels} FROM versions GROUP BY {labels}
            ORDER BY count(*) DESC, {labels} LIMIT {NUMBERED_LABELS}
        ), listed AS (
            SELECT sort_array(collect_list(struct({labels}))) AS list FROM frequent
        ), numbered AS (
            SELECT *, int(array_position((SELECT list FROM listed), struct({labels}))) AS label_no
            FROM versions
        ), packed AS (
            SELECT {", ".join(non_label_columns)}, label_no,
                if(label_no = 0, struct({labels}), NULL) AS rare_labels
            FROM numbered
        ), crowded AS (
            SELECT county_fips AS crowded_key FROM versions
            GROUP BY county_fips HAVING count(*) > {CROWDED_KEY_ROWS}
        ), trimmed AS (
            ({join_skewed_keys_sql("ANTI")}) UNION ALL ({deduplicate_sql(join_skewed_keys_sql("SEMI"))})
        ), labelled AS (
            SELECT *, coalesce(rare_labels, get((SELECT list FROM listed), label_no - 1)) AS labels
            FROM ({deduplicate_sql(f"SELECT /*+ {repartition_hint} */ * FROM trimmed")})
        )
        SELECT {", ".join(output_columns)} FROM labelled
    """


def demographics_view_sql(raw_table: str, key_width: int) -> str:
    """Return view SQL equivalent to :func:`stage_demographics`."""
    counties_sql = (
        f"SELECT *, lpad(fips, {key_width}, '0') AS county_fips FROM {raw_table}"
    )
    return _first_per_key_sql(DEMOGRAPHIC_COLUMNS, counties_sql, "county_fips", "fips")


def joined_view_sql(estimates_view: str, demographics_view: str) -> str:
    """Return view SQL equivalent to :func:`join_health_demographics`."""
    columns = [f"health.{name}" for name in _JOINED_ESTIMATE_COLUMNS]
    columns += [f"census.{name}" for name in _JOINED_CENSUS_COLUMNS]
    return f"""
        SELECT {", ".join(columns)}, census.county_fips IS NOT NULL AS has_acs_data
        FROM {estimates_view} AS health
        LEFT JOIN {demographics_view} AS census ON health.county_fips = census.county_fips
    """
