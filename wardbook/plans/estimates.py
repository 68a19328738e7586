"""Approximate aggregates based on sketches: bounded-size summaries that can be stored and merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from wardbook.functions.periods import MINUTE, elapsed, year_month
from wardbook.functions.sql import named
from wardbook.operators.merge import union_all
from wardbook.operators.skew import shuffle_partitions
from wardbook.plans.cohorts import (
    FACILITY_MONTH_KEYS,
    IS_LIVE,
    counted_visits,
    filter_not_null,
)
from wardbook.schemas import BIGINT, INT, columns
from wardbook.sources.scratch import materialize

PATIENT_SKETCHES = columns(
    facility_id=BIGINT, year=INT, month=INT, visits=BIGINT, sketch=BinaryType()
)

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
# 2**15 retained hashes: about 256 kB per sketch, exact below that many patients.
_THETA_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def patient_sketches(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute the exact visit count and a HyperLogLog sketch of patient IDs per facility and month."""
    return (
        filter_not_null(counted_visits(visits, archive), "patient_id")
        .groupBy("facility_id", *year_month("entered_at"))
        .agg(
            *named(visits="count(*)", sketch=f"hll_sketch_agg(patient_id, {_HLL_BITS})")
        )
    )


def distinct_patients(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into visit counts and patient estimates per facility-month, facility, month and network."""
    aggs = {
        "visits": "coalesce(sum(visits), 0)",
        "patients": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    level = "CASE WHEN grouping(month) = 1 THEN 'facility' WHEN grouping(facility_id) = 1 THEN 'month' END"
    rollup = sketches.groupingSets(
        [FACILITY_MONTH_KEYS, ["facility_id"], ["year", "month"]], *FACILITY_MONTH_KEYS
    ).agg(*named(level=f"coalesce({level}, 'facility_month')", **aggs))
    grand_total = sketches.agg(*named(level="'network'", **aggs))
    return rollup.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *FACILITY_MONTH_KEYS, *aggs
    )


def lab_turnaround(requisitions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 minutes from sample collection to result, per facility and per test."""
    results = (
        filter_not_null(requisitions, "facility_id", "test_code")
        .filter("validated_at >= collected_at")
        .withColumn("minutes", elapsed("collected_at", "validated_at", MINUTE))
    )
    quantiles = (
        f"percentile_approx(minutes, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    groups = "stack(2, 'facility', facility_id, 'test', bigint(test_code)) AS (level, group_id)"
    return (
        results.selectExpr(groups, "minutes")
        .groupBy("level", "group_id")
        .agg(*named(results="count(*)", q=quantiles))
        .selectExpr(
            "level",
            "group_id",
            "results",
            "q[0] AS p50_minutes",
            "q[1] AS p90_minutes",
            "q[2] AS p99_minutes",
        )
    )


def shared_patients(
    visits: DataFrame,
    archive: DataFrame,
    admissions: DataFrame,
    requisitions: DataFrame,
) -> DataFrame:
    """Estimate the number of patients shared by each pair of facilities.

    Activity is aggregated to one theta sketch per facility, and only the sketches are self-joined. Each
    output row costs one intersection, and the join is tiled to distribute that work across partitions.
    """
    sources = [
        visits.filter(IS_LIVE),
        archive.filter(IS_LIVE),
        admissions.filter(IS_LIVE),
        requisitions,
    ]
    contacts = union_all(df.select("facility_id", "patient_id") for df in sources)
    per_facility = filter_not_null(contacts, "facility_id", "patient_id").groupBy(
        "facility_id"
    )
    sketches = materialize(
        per_facility.agg(*named(sketch=f"theta_sketch_agg(patient_id, {_THETA_BITS})")),
        "theta",
    )
    num_partitions = shuffle_partitions(sketches.sparkSession)
    num_tiles = 2 * math.isqrt(num_partitions)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.selectExpr(
            f"facility_id AS facility_{suffix}",
            f"sketch AS sketch_{suffix}",
            f"pmod(hash(facility_id), {num_tiles}) AS tile_{suffix}",
            f"explode(sequence(0, {num_tiles - 1})) AS tile_{other_suffix}",
        ).repartition(num_partitions, "tile_a", "tile_b")

    overlap = "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b))"
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["tile_a", "tile_b"])
        .filter("facility_a < facility_b")
        .selectExpr("facility_a", "facility_b", f"{overlap} AS shared_patients")
    )
