"""Hand-off CSV files: reading, type inference, loading and validation."""

import re
from collections import defaultdict

import pytest

from countyscope.plans.history import run_release_diff
from countyscope.schemas import KEY_COLUMN, REQUIRED_COLUMNS, VALUE_COLUMN
from countyscope.sources.handoff import (
    RAW_TABLE_BY_DATASET,
    run_infer_csv_types,
    run_read_estimate_csv,
    parse_csv_files,
    cast_to_declared_schema,
)
from countyscope.storage.tables import StoredTable
from tests import brute_force
from tests.made_up import make_csv_file_row, make_input_df
from tests.support import assert_same_rows, round_half_up, run_spec, to_tuples


def test_estimate_csv_parsing_matches_csv_module(spark, data_dir, tmp_path):
    records_df = run_read_estimate_csv(spark, data_dir, tmp_path)
    assert_same_rows(records_df, brute_force.expected_csv_records(data_dir, "places"))
    files = [
        file for file in brute_force.csv_files(data_dir) if file["dataset"] == "places"
    ]
    rejected_df = StoredTable(spark, f"{tmp_path}/rejected_records").read()
    assert rejected_df.count() == sum(file["rejected"] for file in files)


def test_parses_long_fields_unbalanced_quotes_and_byte_order_mark(spark):
    long_field = 'a "quoted", broken\r\nline ' * 40_000
    escaped = long_field.replace('"', '""')
    text = f'\N{BYTE ORDER MARK}LocationID,measure\n01,"{escaped}"\n02,5" tall\n03,"open, to the end'
    files_df = make_input_df(spark, "csv_files", [make_csv_file_row(1, "places", text)])
    records_df = cast_to_declared_schema(parse_csv_files(files_df), "places")
    assert sorted(to_tuples(records_df.select("locationid", "measure"))) == [
        ("01", long_field),
        ("02", '5" tall'),
        ("03", "open, to the end"),
    ]


def test_inferred_types_match_full_scan(spark, data_dir):
    file_counts = defaultdict(int)
    values = defaultdict(list)
    for file in brute_force.csv_files(data_dir):
        for name in file["header"]:
            file_counts[file["dataset"], name] += 1
            values[file["dataset"], name] += [
                record[name] for record in file["records"].values()
            ]

    def expected_row(column: tuple[str, str]) -> tuple:
        non_empty = [text for text in values[column] if text]
        empty_count = len(values[column]) - len(non_empty)
        is_key = column[1] in ("locationid", "fips", "state", "county")
        is_string = is_key or any(
            brute_force.number(text) is None for text in non_empty
        )
        is_int = non_empty and all(
            re.fullmatch(r" *[+-]?[0-9]{1,18} *", text) for text in non_empty
        )
        data_type = (
            "string"
            if is_string
            else "bigint" if is_int and not empty_count else "double"
        )
        return *column, data_type, file_counts[column], len(non_empty), empty_count

    assert_same_rows(
        run_infer_csv_types(spark, data_dir), map(expected_row, file_counts)
    )


def verdict(file: dict) -> tuple:
    table = RAW_TABLE_BY_DATASET[file["dataset"]]
    records = list(file["records"].values())
    keys = [record.get(KEY_COLUMN[table]) for record in records]
    values = [brute_force.number(record.get(VALUE_COLUMN[table])) for record in records]
    values = [value for value in values if value is not None]
    dedup_keys = {
        tuple(map(record.get, ("locationid", "measureid", "year")))
        for record in records
    }
    is_estimates = file["dataset"] == "places"
    violation_counts = (
        len(set(REQUIRED_COLUMNS[table]) - set(file["header"])),
        len(records) - len(dedup_keys) if is_estimates else 0,
        sum(key is not None and not re.fullmatch("[0-9]{11}", key) for key in keys),
        sum(not 0 <= value <= 100 if is_estimates else value <= 0 for value in values),
    )
    accepted = bool(records) and not any(violation_counts)
    return file["file_id"], file["dataset"], len(records), *violation_counts, accepted


def test_release_diff_matches_brute_force_comparison(spark, data_dir):
    def get_values_by_key(**overrides) -> dict:
        yearly_rows = to_tuples(
            run_spec("year_over_year_change", data_dir, **overrides)
        )
        return {row[:3]: row[3] for row in yearly_rows}

    archived = brute_force.to_loaded_table(
        brute_force.expected_csv_records(data_dir, "places"), "file_id"
    )
    old = get_values_by_key(places_county=archived)
    new = get_values_by_key()
    groups = defaultdict(list)
    for key in old.keys() | new.keys():
        groups[key[1:]].append(key)

    def expected_row(group: tuple) -> tuple:
        matched = [key for key in groups[group] if key in old and key in new]
        diffs = [
            abs(old[key] - new[key])
            for key in matched
            if None not in (old[key], new[key])
        ]
        unmatched_counts = (
            sum(key not in side for key in groups[group]) for side in (new, old)
        )
        revised_count = sum(old[key] != new[key] for key in matched)
        diff_stats = (
            (round_half_up(sum(diffs) / len(diffs)), max(diffs))
            if diffs
            else (None, None)
        )
        return *group, len(matched), *unmatched_counts, revised_count, *diff_stats

    assert_same_rows(run_release_diff(spark, data_dir), map(expected_row, groups))
