"""Cluster incidents into typical crash scenarios using k-means on categorical features.

Unknown values are dropped and the rest are weighted by inverse document frequency (IDF), so rare values weigh more.
Otherwise the clusters would mostly reflect missing fields and dominant values such as clear weather.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit

from crashline.functions.blanks import NO_DATA
from crashline.functions.literals import string_array_sql
from crashline.models.training import WEIGHT_COLUMN, fit
from crashline.operators.summaries import count_by
from crashline.schemas import CRASH_CATEGORIES, CRASH_ID
from crashline.sinks.scratch import materialize_with_count

FEATURES = ("time_of_day", *CRASH_CATEGORIES, "driver_action", "physical_condition")

_UNKNOWN_VALUES_SQL = string_array_sql([NO_DATA, "UNKNOWN", "UNDETERMINED"])
_SLOTS = 2048

# A value is a trait of a scenario if it reaches this share within the cluster and this lift over the other clusters.
_MIN_TRAIT_SHARE = 0.35
_MIN_TRAIT_LIFT = 1.5

_TIME_OF_DAY_SQL = f"""CASE
    WHEN crash_hour NOT BETWEEN 0 AND 23 THEN '{NO_DATA}'
    WHEN crash_hour BETWEEN 6 AND 9 THEN 'MORNING'
    WHEN crash_hour BETWEEN 10 AND 14 THEN 'MIDDAY'
    WHEN crash_hour BETWEEN 15 AND 18 THEN 'AFTERNOON'
    WHEN crash_hour BETWEEN 19 AND 22 THEN 'EVENING'
    ELSE 'NIGHT' END"""


def assign_scenarios(
    incidents: DataFrame, scenarios: int = 12, seed: int = 0
) -> DataFrame:
    """Return each incident with its features and the nearest of at most `scenarios` clusters.

    `scenario_no` ranks clusters by descending size, `scenario` lists the cluster's distinguishing traits,
    `scenario_cases` is its size, and `typicality` is the fraction of those traits that the incident has.
    """
    incidents = incidents.withColumn("time_of_day", expr(_TIME_OF_DAY_SQL))
    features_df = incidents.selectExpr(
        f"struct({CRASH_ID}, crash_date, {', '.join(FEATURES)}) AS incident",
        *(
            f"if(array_contains({_UNKNOWN_VALUES_SQL}, {name}), NULL, '{name}: ' || {name}) AS {name}"
            for name in FEATURES
        ),
    )
    # Initial centroids are sampled by row position, so sort within partitions for reproducibility.
    counts_df = count_by(features_df, FEATURES, WEIGHT_COLUMN).sortWithinPartitions(
        *FEATURES
    )
    profiles, profile_count = materialize_with_count(counts_df, "profiles")
    model = _fit(profiles, scenarios, seed) if profile_count else None

    def assign_clusters(df: DataFrame) -> DataFrame:
        return model.transform(df) if model else df.withColumn("prediction", lit(0))

    # Safe to broadcast: there is one description row per cluster.
    clustered_df = assign_clusters(features_df).join(
        broadcast(_describe_clusters(assign_clusters(profiles))), "prediction"
    )
    typicality_sql = f"try_divide(size(array_intersect(traits, array({', '.join(FEATURES)}))), size(traits))"
    return clustered_df.selectExpr(
        "incident.*",
        "scenario_no",
        "scenario",
        "scenario_cases",
        f"{typicality_sql} AS typicality",
    )


def _fit(profiles: DataFrame, scenarios: int, seed: int) -> PipelineModel:
    """Fit k-means on normalised, IDF-weighted features.

    IDF is computed over incidents: among distinct profiles, every value looks common once most combinations occur.
    """
    hashed_df = fit(profiles, FEATURES, _SLOTS, []).transform(profiles)
    frequencies = (
        hashed_df.select(
            Summarizer.mean(col("features"), col(WEIGHT_COLUMN).cast("double"))
        )
        .first()[0]
        .toArray()
    )
    idf_weights = -np.log(
        frequencies, out=np.zeros_like(frequencies), where=frequencies > 0
    )
    stages = [
        ElementwiseProduct(
            scalingVec=idf_weights, inputCol="features", outputCol="weighted"
        ),
        Normalizer(inputCol="weighted", outputCol="direction"),
        # Only the row solver handles fewer distinct profiles than clusters.
        KMeans(
            featuresCol="direction",
            weightCol=WEIGHT_COLUMN,
            k=scenarios,
            seed=seed,
            maxIter=15,
            tol=0.02,
            solver="row",
        ),
    ]
    return fit(profiles, FEATURES, _SLOTS, stages)


def _describe_clusters(profiles: DataFrame) -> DataFrame:
    cluster_sizes = profiles.groupBy("prediction").agg(
        F.sum(WEIGHT_COLUMN).alias("scenario_cases")
    )
    cluster_sizes = cluster_sizes.withColumn(
        "other_cases", expr("sum(scenario_cases) OVER () - scenario_cases")
    )
    trait_counts = (
        profiles.withColumn("trait", explode(array(*FEATURES)))
        .groupBy("prediction", "trait")
        .agg(F.sum(WEIGHT_COLUMN).alias("cases"))
    )
    trait_counts = trait_counts.withColumn(
        "elsewhere", expr("sum(cases) OVER (PARTITION BY trait) - cases")
    )
    min_share_sql = f"greatest({_MIN_TRAIT_SHARE}, {_MIN_TRAIT_LIFT} * try_divide(elsewhere, other_cases))"
    return (
        trait_counts.join(broadcast(cluster_sizes), "prediction")
        .groupBy("prediction", "scenario_cases")
        .agg(
            expr(
                f"sort_array(collect_list(if(cases / scenario_cases >= {min_share_sql}, trait, NULL))) AS traits"
            )
        )
        .withColumn(
            "scenario",
            expr(
                "if(size(traits) > 0, array_join(traits, '; '), 'nothing in particular')"
            ),
        )
        .withColumn(
            "scenario_no",
            expr(
                "row_number() OVER (ORDER BY scenario_cases DESC, scenario, prediction)"
            ),
        )
    )
