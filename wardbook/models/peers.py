"""Clustering of facilities into peer groups by activity mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.plans.cohorts import IS_LIVE, counted_visits, filter_not_null
from wardbook.plans.outpatient import IS_NEW, IS_PRESCRIBED
from wardbook.session import parallel_map
from wardbook.sources.scratch import materialize

SHARE_COLUMNS = ["new_share", "rx_share", "inpatient_share", "lab_share"]


def activity_mix(
    visits: DataFrame,
    archive: DataFrame,
    admissions: DataFrame,
    requisitions: DataFrame,
) -> DataFrame:
    """Compute the four size-independent activity ratios in ``SHARE_COLUMNS`` for each facility with visits."""
    outpatient = counted_visits(visits, archive).selectExpr(
        "facility_id", f"{IS_NEW} AS is_new", f"{IS_PRESCRIBED} AS is_rx"
    )
    inpatient = admissions.filter(IS_LIVE).selectExpr("facility_id", "true AS is_stay")
    lab = filter_not_null(requisitions, "request_no").selectExpr(
        "facility_id", "true AS is_request"
    )
    events = outpatient.unionByName(inpatient, allowMissingColumns=True).unionByName(
        lab, allowMissingColumns=True
    )
    mix = events.groupBy("facility_id").agg(
        *named(
            new_share="try_divide(count_if(is_new), count(is_new))",
            rx_share="try_divide(count_if(is_rx), count(is_new))",
            inpatient_share="count(is_stay) / count(*)",
            lab_share="count(is_request) / count(*)",
        )
    )
    return filter_not_null(mix, "new_share")


def assign_peer_groups(
    mix: DataFrame, num_groups: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based ``peer_group`` to each ``activity_mix`` row, using the best of ``num_runs`` k-means fits."""
    sorted_mix = materialize(mix.orderBy("facility_id"), "activity-mix")
    num_groups = min(num_groups, sorted_mix.select(SHARE_COLUMNS).distinct().count())
    if num_groups < 2:
        return sorted_mix.withColumn("peer_group", F.lit(0))
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(sorted_mix)
    models = parallel_map(
        sorted_mix.sparkSession,
        lambda seed: KMeans(
            k=num_groups, seed=seed, initSteps=num_groups, predictionCol="peer_group"
        ).fit(features_df),
        range(num_runs),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
