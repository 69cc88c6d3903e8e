"""County similarity: social risk clusters, demographic segments and nearest-neighbour peers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.domain import DEMOGRAPHIC_FIGURES
from countyscope.functions.exact import exact_sum
from countyscope.functions.pairs import scatter, to_integer_units
from countyscope.functions.rowwise import sum_columns
from countyscope.learning.indices import county_profiles
from countyscope.operators.kmeans import (
    Clusters,
    ConvergenceError,
    run_lloyd,
    seed_centres,
)
from countyscope.operators.neighbours import nearest_neighbours
from countyscope.operators.ordering import with_tiles
from countyscope.plans.marts import load_fact
from countyscope.plans.staging import read_demographics
from countyscope.sources.tables import create_small_dataframe
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize, resolve_output_folder

# Maps each centroid column of the social risk clusters to its measure ID.
RISK_CENTRES = {
    "centre_food": "FOODINSECU",
    "centre_housing": "HOUSINSECU",
    "centre_transport": "LACKTRPT",
    "centre_loneliness": "LONELINESS",
}
PEER_FIGURES = (
    "median_household_income",
    "pct_uninsured",
    "pct_below_poverty",
    "pct_65_plus",
)


def social_risk_clusters(
    fact_df: DataFrame, num_clusters: int = 4, max_passes: int = 20
) -> DataFrame:
    """Run k-means on four social risks, initialised from ascending quantiles of their sum."""
    measures = tuple(RISK_CENTRES.values())
    features_df = materialize(county_profiles(fact_df, measures).dropna())
    features_df = features_df.withColumn("total", sum_columns(map(F.col, measures)))
    features_df = with_tiles(
        features_df, {"first_cluster": "total"}, "county_fips", num_clusters
    )
    labels, model, _ = run_lloyd(
        features_df, measures, F.col("first_cluster"), max_passes
    )
    cluster_id = F.col("cluster_no")
    return features_df.withColumn("cluster_no", labels).select(
        "county_fips",
        cluster_id,
        model.size(cluster_id).alias("cluster_size"),
        *(
            (model.centre(cluster_id)[axis] / 100).alias(name)
            for axis, name in enumerate(RISK_CENTRES)
        ),
    )


def select_integer_features(
    demographics_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Select the county key and the given features in the integer units used for clustering."""
    feature_columns = (
        to_integer_units(demographics_df, name).alias(name) for name in features
    )
    return demographics_df.select("county_fips", *feature_columns)


def fit_single_cluster(features_df: DataFrame, features: Sequence[str]) -> Clusters:
    """Fit all rows as cluster 1, scaling each feature by 1 / sample stddev, or by 0 if constant."""
    count = F.count("*")
    scatter_exprs = [
        scatter(count, F.sum(x), F.sum(x), exact_sum(x * x))
        for x in map(F.col, features)
    ]
    row_count, sums, scatters = features_df.agg(
        count, F.array(*map(F.sum, features)), F.array(*scatter_exprs)
    ).first()
    scales = [
        math.sqrt(row_count * (row_count - 1) / int(value)) if value else 0.0
        for value in scatters
    ]
    centroid = [total / row_count if row_count else 0.0 for total in sums]
    return Clusters(features, scales, {1: centroid}, {1: row_count})


def segment_counties(
    demographics_df: DataFrame,
    segments: int = 6,
    seed: int = 0,
    tolerance: float = 0.005,
    max_passes: int = 300,
) -> tuple[DataFrame, Clusters]:
    """Segment counties with k-means on nine standardised features, numbered by ascending income.

    Iterates until the fraction of counties changing segment is at most ``tolerance``, and raises
    ``ConvergenceError`` if that takes more than ``max_passes``. Counties with a missing feature
    get no segment. The returned model can assign new counties.
    """
    features = DEMOGRAPHIC_FIGURES
    counties_df = materialize(select_integer_features(demographics_df, features))
    complete_df = counties_df.dropna()
    global_cluster = fit_single_cluster(complete_df, features)
    scales = global_cluster.scales
    initial_model = seed_centres(
        complete_df, "county_fips", global_cluster, segments, seed
    )
    labels, fitted_model, converged = run_lloyd(
        complete_df, features, initial_model.nearest(), max_passes, scales, tolerance
    )
    if not converged:
        raise ConvergenceError(
            f"Counties still change segment after {max_passes} passes"
        )

    # Income is the first feature, so sorting the centroids sorts by mean income.
    labels_by_income = sorted(fitted_model.centres, key=fitted_model.centres.get)
    segment_ids = {
        label: segment_id for segment_id, label in enumerate(labels_by_income, start=1)
    }
    model = Clusters(
        features,
        scales,
        {
            segment_id: fitted_model.centres[label]
            for label, segment_id in segment_ids.items()
        },
        {
            segment_id: fitted_model.sizes[label]
            for label, segment_id in segment_ids.items()
        },
    )
    segment = F.array_position(F.lit(labels_by_income).cast("array<int>"), labels).cast(
        "int"
    )
    assignments_df = counties_df.withColumn("segment", segment)
    distance = model.distance(F.col("segment")).alias("distance")
    return assignments_df.select("county_fips", "segment", distance), model


def save_segments(spark: SparkSession, model: Clusters, location: str) -> None:
    rows = [
        (
            segment_id,
            model.sizes[segment_id],
            list(model.coordinates),
            model.scales,
            centroid,
        )
        for segment_id, centroid in model.centres.items()
    ]
    schema = "segment int, size long, figures array<string>, scales array<double>, at array<double>"
    StoredTable(spark, location).replace(create_small_dataframe(spark, rows, schema))


def load_segments(spark: SparkSession, location: str) -> Clusters:
    """Load a saved model whose ``nearest()`` assigns rows from :func:`select_integer_features`."""
    rows = StoredTable(spark, location).read().collect()
    centroids, sizes = (
        {row.segment: row[name] for row in rows} for name in ("at", "size")
    )
    return Clusters(rows[0].figures, rows[0].scales, centroids, sizes)


def peer_counties(demographics_df: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each county's nearest neighbours by standardised income, coverage, poverty and age."""
    features_df = materialize(
        select_integer_features(demographics_df, PEER_FIGURES).dropna()
    )
    scales = zip(PEER_FIGURES, fit_single_cluster(features_df, PEER_FIGURES).scales)
    standardised_df = features_df.withColumns(
        {name: F.col(name) * scale for name, scale in scales}
    )
    neighbours_df = nearest_neighbours(
        standardised_df, "county_fips", PEER_FIGURES, num_peers
    )
    return neighbours_df.select(
        "county_fips",
        F.col("position").cast("int").alias("peer_rank"),
        F.col("peer").alias("peer_fips"),
        "distance",
    )


def run_social_risk_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster counties by food, housing, transport and loneliness risk."""
    return social_risk_clusters(
        load_fact(spark, data_dir, list(RISK_CENTRES.values())), clusters
    )


def run_segment_counties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = 6,
    seed: int = 0,
    tolerance: float = 0.005,
    max_passes: int = 300,
) -> DataFrame:
    """Fit demographic county segments and save their feature scales and centroids."""
    demographics_df = read_demographics(spark, data_dir)
    assignments_df, model = segment_counties(
        demographics_df, segments, seed, tolerance, max_passes
    )
    save_segments(
        spark,
        model,
        f"{resolve_output_folder(spark, output_dir, 'learning')}/county_segments",
    )
    return assignments_df


def run_peer_counties(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find demographically similar counties for every county, from any state."""
    return peer_counties(read_demographics(spark, data_dir), peers)
