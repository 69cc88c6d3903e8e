"""County adjacency analyses: neighbour gaps, belts, spatial clustering and outreach sites."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.analyses.slices import filter_census_matched, filter_published_values
from countyscope.functions.exact import (
    from_hundredths,
    hundredths,
    mean_from_total,
    rounded_percent,
    to_wide_decimal,
)
from countyscope.functions.keys import pad_or_truncate_key, state_code
from countyscope.functions.labels import first_match
from countyscope.operators.components import connected_components_colocated
from countyscope.operators.joins import join_lookup
from countyscope.plans.marts import load_fact, load_ranked_estimates
from countyscope.plans.staging import ESTIMATE_KEY, read_demographics
from countyscope.settings import get_key_width
from countyscope.sources.tables import create_small_dataframe, read_table
from countyscope.storage.workspace import (
    materialize,
    materialize_as_parquet,
    materialize_with_metric,
)

# Sites checked for overlapping coverage per pass. Yields at most 2 ** _MAX_CANDIDATE_SITES sums.
_MAX_CANDIDATE_SITES = 14


def read_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct county adjacency edges in both directions, normalizing keys as in staging."""
    width = get_key_width(spark)
    county, neighbour = (
        pad_or_truncate_key(F.col(key), width)
        for key in ("county_fips", "neighbour_fips")
    )
    edges = [
        F.struct(src.alias("county_fips"), dst.alias("neighbour_fips"))
        for src, dst in ((county, neighbour), (neighbour, county))
    ]
    adjacency = read_table(spark, data_dir, "county_adjacency").filter(
        county != neighbour
    )
    return adjacency.select(F.inline(F.array(*edges))).distinct()


def _materialize_hundredths(estimates: DataFrame) -> DataFrame:
    """Materialize published values in hundredths, since both sides of the self-join read them."""
    units = hundredths("prevalence_pct").alias("units")
    return materialize(filter_published_values(estimates).select(*ESTIMATE_KEY, units))


def _collect_measure_map(value: Column | str) -> Column:
    """Aggregate a county's rows into a map from ``measure_id`` to ``value``."""
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("measure_id", value)))
    )


def _with_neighbours(df: DataFrame, borders: DataFrame, column: str) -> DataFrame:
    """Add ``around``, an array of each neighbour's ``neighbour_fips`` and ``column`` as ``theirs``.

    Only neighbours with the same measure are included. Each county's values are packed into one
    row for the join and exploded after the last shuffle, which avoids shuffling or sorting one row
    per border and measure.
    """
    by_neighbour = df.groupBy(F.col("county_fips").alias("neighbour_fips"))
    neighbour_maps = (
        borders.join(
            by_neighbour.agg(_collect_measure_map(column).alias("across")),
            "neighbour_fips",
        )
        .repartition("county_fips")
        .groupBy("county_fips")
        .agg(F.collect_list(F.struct("neighbour_fips", "across")).alias("bordering"))
    )

    def attach_neighbours(row: Column) -> Column:
        def lookup_value(neighbour: Column) -> Column:
            value = neighbour["across"][row["measure_id"]].alias("theirs")
            return F.struct(neighbour["neighbour_fips"].alias("neighbour_fips"), value)

        neighbours = F.transform(F.coalesce("bordering", F.array()), lookup_value)
        return row.withField(
            "around", F.filter(neighbours, lambda x: x["theirs"].isNotNull())
        )

    return (
        df.groupBy("county_fips")
        .agg(F.collect_list(F.struct(*df.drop("county_fips").columns)).alias("own"))
        .join(neighbour_maps, "county_fips", "left")
        .select("county_fips", F.inline(F.transform("own", attach_neighbours)))
    )


def _explode_neighbours(df: DataFrame, borders: DataFrame, column: str) -> DataFrame:
    """Pair each row with each same-measure neighbour, whose ``column`` is added as ``theirs``."""
    return _with_neighbours(df, borders, column).select(*df.columns, F.inline("around"))


def _sum_neighbour_values(neighbours: Column | str) -> Column:
    return F.aggregate(
        neighbours, F.lit(0).cast("long"), lambda acc, x: acc + x["theirs"]
    )


def belts(high_estimates: DataFrame, borders: DataFrame) -> DataFrame:
    """Add the ID (lowest FIPS code) and size of each row's belt, i.e. its connected component."""
    nodes = materialize(
        high_estimates.select(
            *ESTIMATE_KEY, F.monotonically_increasing_id().alias("node")
        )
    )
    pairs = _explode_neighbours(
        nodes, borders.filter("county_fips < neighbour_fips"), "node"
    )
    edges = pairs.orderBy("measure_id", "county_fips").selectExpr(
        "node", "theirs AS root"
    )
    components = connected_components_colocated(edges)
    labelled = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_sizes = labelled.groupBy("root").agg(
        F.min("county_fips").alias("belt_id"), F.count("*").alias("belt_size")
    )
    return join_lookup(labelled, component_sizes, ["root"]).drop("node", "root")


def neighbouring_county_gaps(
    ranked: DataFrame, borders: DataFrame, min_rank: float = 75
) -> DataFrame:
    """Compare each estimate with adjacent counties and identify its high-prevalence belt.

    ``sharpest_fips`` is the neighbour with the largest absolute gap, with ties broken by lowest
    FIPS code.
    """
    published = filter_published_values(ranked)
    borders = materialize(borders)
    units = F.col("units")
    county_belts = (
        belts(published.filter(F.col("national_pct_rank") >= min_rank), borders)
        .repartition("county_fips")
        .groupBy("county_fips")
        .agg(_collect_measure_map(F.struct("belt_id", "belt_size")).alias("belts"))
    )

    def gap_sort_key(neighbour: Column) -> Column:
        gap = units - neighbour["theirs"]
        return F.struct(
            -F.abs(gap), neighbour["neighbour_fips"].alias("fips"), gap.alias("gap")
        )

    estimates = published.select(*ESTIMATE_KEY, "state_abbr", "prevalence_pct")
    neighbour_stats = _with_neighbours(
        estimates.withColumn("units", hundredths("prevalence_pct")), borders, "units"
    ).withColumns(
        {
            "neighbour_count": F.size("around").cast("long"),
            "total": _sum_neighbour_values("around"),
            "sharpest": F.array_min(F.transform("around", gap_sort_key)),
        }
    )
    count = F.nullif("neighbour_count", F.lit(0))
    total = F.col("total")
    belt = F.col("belts")[F.col("measure_id")]
    return neighbour_stats.join(county_belts, "county_fips", "left").select(
        *estimates.columns,
        "neighbour_count",
        mean_from_total(total, count).alias("neighbour_avg_pct"),
        mean_from_total(units * count - total, count, 7).alias("gap_to_neighbours"),
        F.col("sharpest.fips").alias("sharpest_fips"),
        from_hundredths(F.col("sharpest.gap"), 7).alias("sharpest_gap"),
        belt["belt_id"].alias("belt_id"),
        belt["belt_size"].alias("belt_size"),
    )


def geographic_clustering(estimates: DataFrame, borders: DataFrame) -> DataFrame:
    """Compute Moran's I over adjacent counties per measure, overall and centred on state means.

    Values near 1 mean neighbours are similar; values near 0 mean no spatial autocorrelation.
    Counties without neighbours are excluded, and an index is null when the variance is zero.
    """
    units = F.col("units")
    is_first_row = F.col("side_no") == 0
    neighbour_states = F.array_distinct(
        F.transform("around.neighbour_fips", state_code)
    )
    neighbours_in_state = F.filter(
        "around", lambda x: state_code(x["neighbour_fips"]) == F.col("their_state")
    )
    # One row per estimate and neighbour state. Per-estimate aggregates use only the first row.
    neighbour_totals = materialize_as_parquet(
        _with_neighbours(_materialize_hundredths(estimates), borders, "units")
        .select("*", F.posexplode(neighbour_states).alias("side_no", "their_state"))
        .select(
            "measure_id",
            state_code(F.col("county_fips")).alias("state"),
            units,
            F.size("around").alias("neighbours"),
            "side_no",
            "their_state",
            F.size(neighbours_in_state).alias("borders"),
            _sum_neighbour_values(neighbours_in_state).alias("total"),
        )
    )

    window = Window.partitionBy("measure_id")
    unique_estimates = neighbour_totals.filter(is_first_row)
    state_means = unique_estimates.groupBy("measure_id", "state").agg(
        (F.sum(F.sum(units)).over(window) / F.sum(F.count("*")).over(window)).alias(
            "nation_mean"
        ),
        (F.sum(units) / F.count("*")).alias("state_mean"),
    )
    neighbour_state_means = state_means.selectExpr(
        "measure_id", "state AS their_state", "state_mean AS their_mean"
    )
    with_means = join_lookup(neighbour_totals, state_means, ["measure_id", "state"])

    def morans_i(mean_column: str, neighbour_mean_column: str) -> Column:
        z = units - F.col(mean_column)
        weight = F.col("borders") / F.col("neighbours")
        spatial_lag = weight * (
            F.col("total") / F.col("borders") - F.col(neighbour_mean_column)
        )
        return F.try_divide(F.sum(z * spatial_lag), F.sum(F.when(is_first_row, z * z)))

    return (
        join_lookup(with_means, neighbour_state_means, ["measure_id", "their_state"])
        .groupBy("measure_id")
        .agg(
            F.count_if(is_first_row).alias("county_count"),
            F.expr("sum(borders) div 2 AS border_count"),
            morans_i("nation_mean", "nation_mean").alias("morans_i"),
            morans_i("state_mean", "their_mean").alias("within_state_i"),
        )
    )


def local_hot_spots(
    estimates: DataFrame, borders: DataFrame, min_z: float = 1.96
) -> DataFrame:
    """Classify each estimate by comparing it and its neighbours with the mean of all counties.

    ``neighbour_z`` is the neighbours' mean minus the overall mean, in standard errors. When its
    magnitude is at least ``min_z``, a county deviating in the same direction is a hot or cold spot,
    and one deviating in the opposite direction is an outlier. The score is null with no neighbours
    or zero variance. This is a screening test, with no correction for multiple comparisons.
    """
    df = _materialize_hundredths(estimates)
    units = F.col("units")
    z = F.col("neighbour_z")
    national_stats = df.groupBy("measure_id").agg(
        (F.sum(units) / F.count("*")).alias("mean"), F.stddev_pop(units).alias("spread")
    )
    neighbour_stats = (
        _explode_neighbours(df, borders, "units")
        .groupBy(*ESTIMATE_KEY)
        .agg(
            F.count("*").alias("neighbours"),
            (F.sum("theirs") / F.count("*")).alias("around"),
        )
    )
    scaled_deviation = (F.col("around") - F.col("mean")) * F.sqrt("neighbours")
    above_mean = units > F.col("mean")
    below_mean = units < F.col("mean")
    rules = [
        (above_mean & (z >= min_z), "hot spot"),
        (below_mean & (z <= -min_z), "cold spot"),
        (above_mean & (z <= -min_z), "high outlier"),
        (below_mean & (z >= min_z), "low outlier"),
    ]
    return (
        join_lookup(df, national_stats, ["measure_id"])
        .join(neighbour_stats, list(ESTIMATE_KEY), "left")
        .withColumn("neighbour_z", F.try_divide(scaled_deviation, "spread"))
        .select(
            *ESTIMATE_KEY,
            from_hundredths(units).alias("prevalence_pct"),
            F.coalesce("neighbours", F.lit(0)).alias("neighbour_count"),
            z,
            first_match(rules, "unremarkable").alias("pattern"),
        )
    )


def state_border_contrasts(estimates: DataFrame, borders: DataFrame) -> DataFrame:
    """Compare adjacent counties across state borders, per measure and pair of states.

    These counties have similar geography but different state laws. Each county pair counts once,
    and ``gap_pct`` is the mean difference: the state with the lower code minus the other state.
    """
    state = state_code(F.col("county_fips"))
    other_state = state_code(F.col("neighbour_fips"))
    value = F.col("units")
    neighbour_value = F.col("theirs")
    count = F.count("*")
    return (
        _explode_neighbours(
            _materialize_hundredths(estimates),
            borders.filter(state < other_state),
            "units",
        )
        .groupBy(
            "measure_id",
            state.alias("state_code"),
            other_state.alias("other_state_code"),
        )
        .agg(
            count.alias("border_count"),
            F.count_if(value > neighbour_value).alias("higher_count"),
            F.count_if(value < neighbour_value).alias("lower_count"),
            (F.sum(value) / count / 100).alias("state_avg_pct"),
            (F.sum(neighbour_value) / count / 100).alias("other_avg_pct"),
            (F.sum(value - neighbour_value) / count / 100).alias("gap_pct"),
        )
    )


def _select_next_sites(coverage: DataFrame) -> list[tuple[str, int, int]]:
    """Return the next batch of greedy selections as (site, new targets, new cases) tuples.

    Marginal gains never increase, so the top candidates can be selected in turn on the driver,
    using totals for the targets each subset of them covers. The batch ends when the best remaining
    candidate no longer beats the initial gain of the best excluded site.
    """
    gains = (
        coverage.groupBy("site")
        .agg((-F.sum("cases")).alias("loss"))
        .select("loss", "site")
    )
    ranking = [
        tuple(row)
        for row in gains.orderBy("loss", "site").take(_MAX_CANDIDATE_SITES + 1)
    ]
    candidates = [site for _, site in ranking[:_MAX_CANDIDATE_SITES]]
    best_excluded = ranking[_MAX_CANDIDATE_SITES:]
    groups = (
        coverage.filter(F.col("site").isin(candidates))
        .groupBy("county_fips", "cases")
        .agg(F.sort_array(F.collect_set("site")).alias("sites"))
        .groupBy("sites")
        .agg(F.count("*").alias("targets"), F.sum("cases").alias("cases"))
        .collect()
    )
    selected = []
    while groups:
        best = min(
            (-sum(g.cases for g in groups if site in g.sites), site)
            for site in candidates
        )
        if best_excluded and best_excluded[0] < best:
            break
        loss, site = best
        selected.append(
            (site, sum(g.targets for g in groups if site in g.sites), -loss)
        )
        groups = [g for g in groups if site not in g.sites]
    return selected


def choose_outreach_sites(
    fact: DataFrame,
    counties: DataFrame,
    borders: DataFrame,
    measure: str = "DIABETES",
    sites: int = 25,
) -> DataFrame:
    """Select sites from ``counties`` by greedy maximum coverage of cases.

    A site covers its own county and its neighbours. Only cases in the lowest income quartile
    count, and ties are broken by lowest FIPS code.
    """
    low_income = filter_census_matched(fact, measure).filter("income_quartile = 1")
    scaled_cases = to_wide_decimal(
        hundredths("prevalence_pct") * F.col("population_18_plus")
    )
    targets, total_cases = materialize_with_metric(
        low_income.filter("prevalence_pct > 0 AND population_18_plus > 0").select(
            "county_fips", scaled_cases.alias("cases")
        ),
        F.sum("cases"),
    )
    adjacent_sites = targets.join(borders, "county_fips").withColumnRenamed(
        "neighbour_fips", "site"
    )
    coverage = adjacent_sites.union(targets.withColumn("site", F.col("county_fips")))
    coverage = materialize(
        coverage.join(counties.selectExpr("county_fips AS site"), "site", "semi")
    )

    selected: list[tuple[str, int, int]] = []
    while len(selected) < sites:
        covered = coverage.filter(F.col("site").isin([site for site, _, _ in selected]))
        if not (
            batch := _select_next_sites(coverage.join(covered, "county_fips", "anti"))
        ):
            break
        selected += batch
    rows = [
        (rank, *selection) for rank, selection in enumerate(selected[:sites], start=1)
    ]
    schema = "pick_no int, county_fips string, new_counties long, cases decimal(38,0)"
    cumulative_cases = F.sum("cases").over(Window.orderBy("pick_no"))
    return create_small_dataframe(fact.sparkSession, rows, schema).select(
        "pick_no",
        "county_fips",
        "new_counties",
        (F.col("cases") * F.lit(Decimal("0.0001")))
        .cast("decimal(24,4)")
        .alias("new_cases"),
        rounded_percent(cumulative_cases, F.lit(total_cases), 5).alias(
            "cumulative_pct"
        ),
    )


def run_neighbouring_county_gaps(
    spark: SparkSession, data_dir: str, min_rank: float = 75
) -> DataFrame:
    """Compare each county with its neighbours to find large gaps and high-prevalence belts."""
    ranked = load_ranked_estimates(
        spark, data_dir, None, ["national_pct_rank", "state_abbr"]
    )
    return neighbouring_county_gaps(ranked, read_borders(spark, data_dir), min_rank)


def run_geographic_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's spatial autocorrelation, overall and within states."""
    estimates = load_ranked_estimates(spark, data_dir, None, needs=())
    return geographic_clustering(estimates, read_borders(spark, data_dir))


def run_local_hot_spots(
    spark: SparkSession, data_dir: str, min_z: float = 1.96
) -> DataFrame:
    """Label counties as hot spots, cold spots or outliers among their neighbours, per measure."""
    estimates = load_ranked_estimates(spark, data_dir, None, needs=())
    return local_hot_spots(estimates, read_borders(spark, data_dir), min_z)


def run_state_border_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare adjacent counties across each state border, for every measure."""
    estimates = load_ranked_estimates(spark, data_dir, None, needs=())
    return state_border_contrasts(estimates, read_borders(spark, data_dir))


def run_choose_outreach_sites(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES", sites: int = 25
) -> DataFrame:
    """Select the outreach sites that cover the most cases in low-income counties."""
    fact = load_fact(spark, data_dir, [measure], ["income_quartile"])
    counties = read_demographics(spark, data_dir)
    borders = read_borders(spark, data_dir)
    return choose_outreach_sites(fact, counties, borders, measure, sites)
