"""Shared test helpers for comparing results and running SQL against a data directory."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from countyscope.schemas import INPUT_TABLE_SCHEMAS
from countyscope.sources.tables import create_small_dataframe, table_path
from countyscope.specs import build_spec_sql


def run_spec(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL spec in DuckDB against ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLE_SCHEMAS:
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(build_spec_sql(name)).to_arrow_table()


def run_spec_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL spec and return a pandas DataFrame with decimals cast to float."""
    table = run_spec(name, data_dir)
    decimal_cols = [
        field.name for field in table.schema if pa.types.is_decimal(field.type)
    ]
    return table.to_pandas().astype(dict.fromkeys(decimal_cols, float))


def make_fact_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a synthetic fact table. Rows default to distinct Texas counties with ACS data."""
    defaults = dict(measure_id="DIABETES", state_abbr="TX", has_acs_data=True)
    types = dict.fromkeys(
        ["county_fips", "county_name", "measure_short", *defaults], "string"
    )
    types["has_acs_data"] = "boolean"
    types |= dict(
        total_population="int", median_household_income="int", income_quartile="int"
    )
    types |= dict(
        population_18_plus="int", uninsured_quartile="int", poverty_quartile="int"
    )
    types |= dict(data_year="int", population_size_category="string")
    decimal_cols = [
        "prevalence_pct",
        "pct_uninsured",
        "pct_below_poverty",
        "pct_65_plus",
    ]
    decimal_cols += ["ci_low", "ci_high", "national_pct_rank"]
    types |= dict.fromkeys(decimal_cols, "decimal(6,2)")

    def to_values(row: dict) -> list:
        decimals = {
            col: Decimal(str(row[col]))
            for col in decimal_cols
            if row.get(col) is not None
        }
        return [(defaults | row | decimals).get(col) for col in types]

    keyed_rows = ({"county_fips": f"{i:011d}"} | row for i, row in enumerate(rows))
    return create_small_dataframe(
        spark, map(to_values, keyed_rows), ", ".join(map(" ".join, types.items()))
    )


def round_half_up(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they revert to defaults, not to previous values."""
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first so floating-point error does not misalign compared rows."""
    float_cols = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_cols = sorted(range(len(rows[0])), key=float_cols.__contains__) if rows else []
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_cols])


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        sort_keys = [(name, "ascending") for name in actual.column_names]
        if actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
            return
    actual, expected = _sort_rows(to_tuples(actual)), _sort_rows(to_tuples(expected))
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or all(
            _values_match(*p, tolerance) for p in zip(row, expected_row, strict=True)
        )
        assert matches, f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
