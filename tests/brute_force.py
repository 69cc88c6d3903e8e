"""Standard-library reference parsers for raw documents, used to verify the Spark readers."""

import csv
import io
import json
import math
import operator
from datetime import datetime, timedelta
from fractions import Fraction
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq

from countyscope.domain import AGE_BAND_CODES, DETAIL_CODES
from countyscope.schemas import CENSUS_RECORD_SCHEMA, ESTIMATE_RECORD_SCHEMA
from countyscope.sources.tables import table_path
from tests.made_up import make_arrow_table


def read_distinct_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a raw document table, deduplicated and sorted by id."""
    table = pq.read_table(table_path(data_dir, table_name))
    by_id = {row[table.column_names[0]]: row for row in table.to_pylist()}
    return [by_id[row_id] for row_id in sorted(by_id)]


def number(text: str | None) -> float | None:
    try:
        is_numeric = set(text.strip(" ")) <= set("0123456789+-.eE")
        return float(text) if is_numeric and math.isfinite(float(text)) else None
    except (AttributeError, ValueError):
        return None


def cast_record(schema, raw_record: dict) -> dict:
    def cast_value(text: str | None, dtype: str):
        if dtype == "int":
            return (
                int(text)
                if text and len(text) == 4 and set(text) <= set("0123456789")
                else None
            )
        return number(text) if dtype == "double" else text

    return {
        f.name: cast_value(raw_record.get(f.name), f.dataType.simpleString())
        for f in schema
    }


def parse_json_items(row: dict, item_type: type) -> list | None:
    try:
        items = json.loads(row["body"], parse_int=str, parse_float=str)
    except (TypeError, ValueError):
        return None
    is_array = isinstance(items, list) and all(
        isinstance(item, item_type) for item in items
    )
    return items if is_array and row["http_status"] == 200 else None


def read_valid_pages(data_dir: str) -> list[dict]:
    raw_pages = read_distinct_rows(data_dir, "places_pages")
    pages = [row | {"records": parse_json_items(row, dict)} for row in raw_pages]
    return [page for page in pages if page["records"] is not None]


def read_deduplicated_pages(data_dir: str) -> dict[tuple, dict]:
    return {
        (page["pull_id"], page["page_offset"]): page
        for page in read_valid_pages(data_dir)
    }


def crude_records(page: dict) -> list[dict]:
    records = []
    for record_no, record in enumerate(page["records"], start=1):
        if record.get("datavaluetypeid") == "CrdPrv":
            row = cast_record(ESTIMATE_RECORD_SCHEMA, record)
            if row["locationid"] is not None:
                row["locationid"] = row["locationid"].rjust(11, "0")
            records.append({"page_id": page["page_id"], "record_no": record_no} | row)
    return records


def expected_ingested_estimates(data_dir: str) -> list[dict]:
    return [
        row
        for page in read_deduplicated_pages(data_dir).values()
        for row in crude_records(page)
    ]


def to_loaded_table(records: list[dict], delivery_id_column: str) -> pa.Table:
    """Build a ``places_county`` table, versioning records by delivery id and record number."""
    start = datetime(2026, 1, 1)
    return make_arrow_table(
        "places_county",
        [
            row
            | {"updated_at": start + timedelta(seconds=row[delivery_id_column])}
            | {"row_id": row["record_no"]}
            for row in records
        ],
    )


def read_census_rows(data_dir: str, endpoint: str) -> list[dict]:
    """Return an endpoint's valid rows as dicts keyed by header name, in response order."""
    valid_rows = []
    for response in read_distinct_rows(data_dir, "acs_responses"):
        header, *rows = parse_json_items(response, list) or [[]]
        for cells in rows if response["endpoint"] == endpoint else ():
            row = dict(zip(header, cells))
            if len(cells) == len(header) and None not in (
                row.get("state"),
                row.get("county"),
            ):
                fips = row["state"].rjust(2, "0") + row["county"].rjust(9, "0")
                valid_rows.append(response | row | {"fips": fips})
    return valid_rows


def parse_census_value(row: dict, code: str) -> float | None:
    value = number(row.get(code))
    return None if value is None or value < -99_999_900 else value


def expected_ingested_census(data_dir: str) -> list[dict]:
    def percent(numerator: float | None, denominator: float | None) -> float | None:
        if numerator is None or not denominator:
            return None
        return float(
            round(100 * Fraction(repr(numerator)) / Fraction(repr(denominator)), 2)
        )

    profiles = {row["fips"]: row for row in read_census_rows(data_dir, "profile")}
    counties = []
    for fips, row in {
        row["fips"]: row for row in read_census_rows(data_dir, "detail")
    }.items():
        county = row | {
            name: parse_census_value(row, code) for name, code in DETAIL_CODES.items()
        }
        county["name"] = row.get("NAME")
        county["pct_uninsured"] = parse_census_value(
            profiles.get(fips, {}), "DP03_0099PE"
        )
        band_counts = [county[band] or 0.0 for band in AGE_BAND_CODES]
        county["pop_65_plus"] = reduce(operator.add, band_counts)
        below_poverty = county["pop_below_poverty"]
        poverty_universe = county["poverty_universe"]
        county["pct_below_poverty"] = percent(below_poverty, poverty_universe)
        for group in (
            "65_plus",
            "white_alone",
            "black_alone",
            "asian_alone",
            "hispanic_latino",
        ):
            pct_column = "pct_" + group.removesuffix("_alone").removesuffix("_latino")
            county[pct_column] = percent(
                county[f"pop_{group}"], county["total_population"]
            )
        counties.append({name: county[name] for name in CENSUS_RECORD_SCHEMA.names})
    return counties


def csv_files(data_dir: str) -> list[dict]:
    """Parse each file into a ``header``, valid ``records`` by number and a ``rejected`` count."""
    files = []
    for file in read_distinct_rows(data_dir, "csv_files"):
        lines = list(
            filter(None, csv.reader(io.StringIO(file["csv_text"] or "", newline="")))
        )
        header = [name.lower() for name in lines[0]] if lines else []
        records = {
            record_no: {name: text or None for name, text in zip(header, line)}
            for record_no, line in enumerate(lines[1:], start=1)
            if len(line) == len(header)
        }
        rejected_count = len(lines[1:]) - len(records)
        files.append(
            file | {"header": header, "records": records, "rejected": rejected_count}
        )
    return [file for file in files if file["dataset"] in ("places", "acs")]


def expected_csv_records(data_dir: str, dataset: str) -> list[dict]:
    schema = ESTIMATE_RECORD_SCHEMA if dataset == "places" else CENSUS_RECORD_SCHEMA
    return [
        {"file_id": file["file_id"], "record_no": record_no}
        | cast_record(schema, record)
        for file in csv_files(data_dir)
        if file["dataset"] == dataset
        for record_no, record in file["records"].items()
    ]
