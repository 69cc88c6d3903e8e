"""Cross-column and cross-row checks on the fact table that single-column tests cannot cover."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.plans.marts import load_fact
from countyscope.plans.staging import ESTIMATE_KEY
from countyscope.quality.report import FAIL, PASS, WARN, CheckReport
from countyscope.storage.workspace import resolve_output_folder

# Row-level violation conditions and their severities. Issues in the source data only warn.
_ROW_CHECKS = {
    "census_flag_matches_tier": (
        "has_acs_data = (population_size_category IS NULL)",
        FAIL,
    ),
    "interval_in_order": ("ci_low > ci_high", WARN),
    "value_within_interval": (
        "ci_low <= ci_high AND prevalence_pct NOT BETWEEN ci_low AND ci_high",
        WARN,
    ),
    "adults_within_population": ("population_18_plus > total_population", WARN),
}

# Columns that should have a single value per county.
_COUNTY_LABEL_CHECKS = {
    "one_name_per_county": "county_name",
    "one_state_per_county": "state_abbr",
}


def check_fact_consistency(fact: DataFrame) -> DataFrame:
    """Run seven checks in a single scan and return ``check_name, violations, status``.

    ``violations`` counts rows for row-level checks and counties for county-level checks.
    """
    label_columns = _COUNTY_LABEL_CHECKS.values()
    # Hash the labels, since min/max on strings would force a sort-based aggregation.
    label_hashes = {
        name: F.expr(f"nvl2({name}, xxhash64({name}), NULL)") for name in label_columns
    }
    # Use a window: grouping by the key would build two hash tables with nearly one entry per row.
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*ESTIMATE_KEY).orderBy("measure_id")) > 1
    )
    flagged = fact.withColumns({"repeats": is_duplicate, **label_hashes})
    severities = {"one_row_per_key": FAIL} | {
        name: s for name, (_, s) in _ROW_CHECKS.items()
    }
    county_violations = flagged.groupBy("county_fips").agg(
        F.count_if("repeats").alias("one_row_per_key"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, (condition, _) in _ROW_CHECKS.items()
        ),
        *(
            (F.min(c) < F.max(c)).cast("long").alias(name)
            for name, c in _COUNTY_LABEL_CHECKS.items()
        ),
    )

    def build_result(name: str) -> Column:
        violations = F.coalesce(F.sum(name), F.lit(0))
        return F.struct(
            F.lit(name).alias("check_name"),
            violations.alias("violations"),
            F.when(violations == 0, PASS)
            .otherwise(severities.get(name, WARN))
            .alias("status"),
        )

    results = F.array(*map(build_result, [*severities, *_COUNTY_LABEL_CHECKS]))
    return county_violations.agg(results.alias("results")).select(F.inline("results"))


def run_check_fact_consistency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check the fact table's grain, intervals, populations and county labels; write the report."""
    location = (
        f"{resolve_output_folder(spark, output_dir, 'consistency')}/fact_consistency"
    )
    report = CheckReport.store(
        check_fact_consistency(load_fact(spark, data_dir)), location
    )
    return report.deliver(strict)
