"""Builders for test input tables. All names, values and malformed payloads are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from countyscope.domain import (
    ALL_MEASURES,
    ENDPOINT_CODES,
    SOCIAL_RISK_MEASURES,
    WIDE_MEASURES,
)
from countyscope.schemas import (
    CENSUS_RECORD_SCHEMA,
    ESTIMATE_RECORD_SCHEMA,
    INPUT_TABLE_SCHEMAS,
)
from countyscope.sources.tables import table_path

PUBLISHED_AT = datetime(2025, 11, 1)
FETCHED_AT = datetime(2026, 9, 13)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " pad ",
    'a "b", c',
    "l\nf",
    "cr\r\nlf",
    "x\ry",
    "back\\",
    "Ñ😀",
    "#1",
]
EDGE_CASE_NUMBERS = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -1.005,
    2.5,
    104.675,
    9999.995,
    3e9,
]
EDGE_CASE_NUMERIC_STRINGS = [
    "",
    " 7.5 ",
    "7,5",
    "7.5d",
    "NaN",
    "1e999",
    "+.5e1",
    "5.",
    "0x1p3",
    "٣",
    "4\n",
]
EDGE_CASE_KEYS = [None, "", "59", "00000000059", "1000000001"]
EDGE_CASE_KEYS += ["480000000029", "4800000000X", "48000000002 "]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLE_SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), INPUT_TABLE_SCHEMAS[name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet. By default the catalog is complete and the rest empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    catalog = [
        dict(
            measure_id=measure, measure_name="-", measure_category="-", survey_year=2023
        )
        for measure in ALL_MEASURES
    ]
    for name in INPUT_TABLE_SCHEMAS:
        rows = {"measure_catalog": catalog, **tables}.get(name, [])
        pq.write_table(make_arrow_table(name, rows), table_path(data_dir, name))
    return str(data_dir)


def make_estimate(
    row_id: int, key: str | None, value: float | None, **overrides
) -> dict:
    defaults = dict(
        updated_at=PUBLISHED_AT, year=2023, stateabbr="TX", measureid="DIABETES"
    )
    row = dict(
        row_id=row_id, locationid=key, data_value=value, datavaluetypeid="CrdPrv"
    )
    return defaults | row | overrides


def make_api_record(key: str = "48000000001", value: str = "1.5", **overrides) -> dict:
    record = dict(locationid=key, measureid="DIABETES", year="2023", data_value=value)
    return record | {"datavaluetypeid": "CrdPrv"} | overrides


def page(page_id: int, body: list | str | None, **overrides) -> dict:
    defaults = dict(
        pull_id=1, page_offset=0, page_limit=50, http_status=200, fetched_at=FETCHED_AT
    )
    text = json.dumps(body) if isinstance(body, list) else body
    return defaults | dict(page_id=page_id, body=text) | overrides


def response(
    response_id: int, endpoint: str, body: list | str | None, **overrides
) -> dict:
    text = json.dumps(body) if isinstance(body, list) else body
    row = dict(response_id=response_id, endpoint=endpoint, body=text)
    return dict(http_status=200, fetched_at=FETCHED_AT) | row | overrides


def make_csv_file_row(file_id: int, dataset: str, text: str | None) -> dict:
    return dict(
        file_id=file_id, dataset=dataset, written_at=PUBLISHED_AT, csv_text=text
    )


class _DirtyDataGenerator(random.Random):
    """Seeded row generator that replaces about 8% of values with edge cases."""

    STATES = {"48": "TX", "28": "MS", "01": "AL"}
    KEYS = [f"{state}{county:09d}" for state in STATES for county in range(1, 16)]
    MEASURES = [*WIDE_MEASURES, *SOCIAL_RISK_MEASURES, "LONELINESS", "CHOLSCREEN"]

    def mostly(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def record(self, key: str, measure: str) -> dict:
        columns = ESTIMATE_RECORD_SCHEMA.names
        defaults = {
            name: self.mostly(f"{name} {measure}", EDGE_CASE_STRINGS)
            for name in columns
        }
        value = self.randrange(80, 120) / 8 * (5 if measure == "DENTAL" else 1)
        return defaults | {
            "year": self.mostly(
                self.choice([2021, 2022, 2023, 2023]), [None, 2030, -5]
            ),
            "stateabbr": self.mostly(self.STATES[key[:2]], [None, "", "US", "tx"]),
            "locationname": self.mostly(f"Shire {key[-1]}", EDGE_CASE_STRINGS),
            "locationid": self.mostly(key, EDGE_CASE_KEYS),
            "measureid": self.mostly(measure, [None, "", "diabetes", " CHD"]),
            "datavaluetypeid": self.mostly("CrdPrv", [None, "AgeAdjPrv", "crdprv"]),
            "data_value": self.mostly(value, EDGE_CASE_NUMBERS),
            "low_confidence_limit": self.mostly(value - 0.5, EDGE_CASE_NUMBERS),
            "high_confidence_limit": self.mostly(value + 0.5, EDGE_CASE_NUMBERS),
            "totalpopulation": self.mostly(
                self.randrange(2_000_000) / 2, EDGE_CASE_NUMBERS
            ),
            "totalpop18plus": self.mostly(
                float(self.randrange(900_000)), EDGE_CASE_NUMBERS
            ),
        }

    def county(self, key: str) -> dict:
        metrics = {
            name: self.randrange(0, 720) / 8 for name in CENSUS_RECORD_SCHEMA.names[4:]
        }
        metrics["median_household_income"] = self.randrange(30, 45) * 1000.5
        metrics["total_population"] = self.choice(
            [24_999.0, 25e3, 1e5, 5e5, 1e6, 800.0]
        )
        name = f"Shire {key[-1]}{self.choice([' County', '', 'ton'])}, State"
        return {
            name: self.mostly(value, EDGE_CASE_NUMBERS)
            for name, value in metrics.items()
        } | {
            "fips": key,
            "name": self.mostly(name, [*EDGE_CASE_STRINGS, "A, B, C", ", "]),
            "state": key[:2],
            "county": key[2:],
        }

    def as_text(self, row: dict) -> dict:
        def stringify(value):
            is_number = isinstance(value, (int, float))
            return (
                self.mostly(repr(value), EDGE_CASE_NUMERIC_STRINGS)
                if is_number
                else value
            )

        return {name: stringify(value) for name, value in row.items()}

    def delivery(self, items: list) -> dict:
        body = json.dumps(items, ensure_ascii=self.random() < 0.5)
        malformed = [None, "", body[:-1], body[: len(body) // 2], body + " x", body * 2]
        malformed += ["[1]", "[null]"]
        malformed += [
            '{"error": true}',
            json.dumps(items[0]) if items else "{}",
            "[['a']]",
            "[]",
        ]
        return {
            "body": self.mostly(self.mostly(f" {body}\n", malformed), malformed),
            "http_status": self.mostly(200, [None, 503]),
            "fetched_at": FETCHED_AT + timedelta(hours=self.randrange(0, 96, 12)),
        }

    def estimates(self) -> list[dict]:
        pairs = [(key, measure) for key in self.KEYS for measure in self.MEASURES]
        pairs += self.choices(pairs, k=len(pairs) // 2)
        timestamps = [PUBLISHED_AT + timedelta(hours=12 * step) for step in range(40)]
        return [
            self.record(*pair) | dict(row_id=row_id, updated_at=self.choice(timestamps))
            for row_id, pair in enumerate(pairs)
        ]

    def adjusted_estimates(self) -> list[dict]:
        type_map = {"CrdPrv": "AgeAdjPrv", "AgeAdjPrv": "CrdPrv"}
        rows = self.estimates()
        return [
            row | {"datavaluetypeid": type_map.get(row["datavaluetypeid"])}
            for row in rows
        ]

    def borders(self) -> list[dict]:
        pairs = [*zip(self.KEYS, self.KEYS[1:-2]), *zip(self.KEYS[5:-2], self.KEYS)]
        pairs += [(key, key) for key in self.KEYS[::9]] + [
            pair[::-1] for pair in pairs[::2]
        ]
        keys = [[self.mostly(key, EDGE_CASE_KEYS) for key in pair] for pair in pairs]
        return [
            dict(pair_id=n, county_fips=a, neighbour_fips=b)
            for n, (a, b) in enumerate(keys)
        ]

    def pages(self) -> list[dict]:
        def make_raw_record() -> dict:
            measure = self.choice(["DIABETES", "DIABETES", *self.MEASURES[:3]])
            record = self.as_text(
                self.record(self.choice(self.KEYS + ["48000000099"]), measure)
            )
            numeric_fields = {
                "year": 2024,
                "data_value": 12.25,
                "locationid": 1000000002,
            }
            record |= self.mostly({}, [numeric_fields])
            return {
                name: value
                for name, value in record.items()
                if value or self.random() < 0.5
            }

        pages = []
        for pull_id in range(24):
            offset = self.mostly(0, [2, -2])
            limit = 2
            page_count = self.randrange(1, 9)
            for page_index in range(page_count + self.randrange(2)):
                limit = (
                    self.choice([limit] * 3 + [1, 3])
                    if pull_id % 2
                    else self.mostly(2, [0, -1])
                )
                is_last = page_index >= page_count - 1
                size = (
                    self.randrange(2)
                    if is_last
                    else max(limit, 0) + self.mostly(0, [1])
                )
                pagination = dict(pull_id=pull_id, page_offset=offset, page_limit=limit)
                for _ in range(self.choice([1, 2, 2])):
                    http_response = self.delivery(
                        [make_raw_record() for _ in range(size)]
                    )
                    pages.append(dict(page_id=len(pages)) | pagination | http_response)
                offset += max(limit, 1)
        return pages

    def responses(self) -> list[dict]:
        def make_census_table(codes: dict[str, str]) -> list[list]:
            columns = {"name": "NAME", "state": "state", "county": "county", **codes}
            header = self.sample(list(columns), len(columns) - self.mostly(0, [1]))
            rows = []
            for key in self.choices(self.KEYS + ["72000000009"], k=self.randrange(9)):
                county = self.as_text(self.county(key))
                county["county"] = self.mostly(
                    key[2:], [key[-2:], "", None, "1234567890"]
                )
                county[self.choice(list(codes))] = self.choice(
                    ["-666666666", "-99999900", "1"]
                )
                values = [county[name] for name in header]
                rows.append(self.mostly(values, [values[1:], [*values, "extra"], []]))
            return [[columns[name] for name in header], *rows]

        return [
            dict(response_id=response_id, endpoint=self.mostly(endpoint, ["other"]))
            | self.delivery(make_census_table(ENDPOINT_CODES[endpoint]))
            for response_id, endpoint in enumerate(list(ENDPOINT_CODES) * 20)
        ]

    def csv_text(self, rows: list[dict]) -> str:
        header = self.sample(list(rows[0]), len(rows[0]) - self.choice([0, 0, 0, 2]))
        buffer = io.StringIO()
        line_ending = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(self.mostly("", [line_ending]))
        writer.writerow(self.mostly(name, [name.upper()]) for name in header)
        for row in rows[1:] + rows[1:][: self.mostly(0, [1])]:
            values = [row[name] for name in header]
            writer.writerow(self.mostly(values, [values[1:], [*values, ""], [], [" "]]))
        return buffer.getvalue().removesuffix(self.choice(["", line_ending]))

    def files(self) -> list[dict]:
        def make_rows(dataset: str) -> list[dict]:
            keys = self.choices(self.KEYS, k=self.randrange(1, 8))
            rows = (
                self.record(k, "CHD") if dataset == "places" else self.county(k)
                for k in keys
            )
            return [self.as_text(row) | {"batch": " +12 "} for row in rows]

        return [
            make_csv_file_row(
                file_id,
                dataset,
                self.mostly(self.csv_text(make_rows(dataset)), [None, "", "\n"]),
            )
            for file_id, dataset in enumerate(
                ["places", "places", "acs"] * 14 + ["other"]
            )
        ]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all non-static tables with nulls, duplicates, ties, bad keys and malformed bodies."""
    generator = _DirtyDataGenerator(seed)
    census_keys = [
        *generator.KEYS[2:],
        "1000000001",
        "480000000039",
        "72000000001",
        "9",
    ]
    return {
        "places_county": generator.repeated(generator.estimates()),
        "acs_county": [generator.county(key) for key in census_keys],
        "places_pages": generator.repeated(generator.pages()),
        "acs_responses": generator.repeated(generator.responses()),
        "csv_files": generator.repeated(generator.files()),
        "places_age_adjusted": generator.repeated(generator.adjusted_estimates()),
        "county_adjacency": generator.repeated(generator.borders()),
    }
