"""Network-wide views of daily activity and patient movement between facilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.periods import Period
from wardbook.functions.sql import named
from wardbook.operators.graph import page_rank
from wardbook.operators.merge import union_all
from wardbook.operators.ordered import last_before, with_running_aggregates
from wardbook.operators.series import fill_days
from wardbook.plans.cohorts import IS_LIVE, counted_visits, filter_not_null
from wardbook.plans.inpatient import admission_events
from wardbook.sources.scratch import materialize


def daily_activity(
    visits: DataFrame,
    archive: DataFrame,
    admissions: DataFrame,
    requisitions: DataFrame,
    facilities: DataFrame,
    period: Period,
) -> DataFrame:
    """Count activity per known facility for every day in ``period``, with a seven-day moving average of visits."""
    records = admissions.filter(IS_LIVE)
    sources = {
        "visits": (counted_visits(visits, archive), "entered_at"),
        "admissions": (admission_events(records).distinct(), "day"),
        "discharges": (filter_not_null(records, "admission_no"), "discharged_at"),
        "lab_requests": (filter_not_null(requisitions, "request_no"), "required_at"),
    }
    events = union_all(
        df.filter(period.holds(ts_col)).selectExpr(
            "facility_id", f"to_date({ts_col}) AS day", f"'{name}' AS service"
        )
        for name, (df, ts_col) in sources.items()
    )
    # Add a placeholder event per facility so that those with no activity still get a time series.
    placeholders = facilities.selectExpr(
        "facility_id", f"DATE '{period.first}' AS day", "'' AS service"
    )
    daily = (
        events.unionByName(placeholders)
        .groupBy("facility_id", "day")
        .agg(*named(**{name: f"count_if(service = '{name}')" for name in sources}))
        .join(facilities.select("facility_id").distinct(), "facility_id")
    )
    rolling_window = "OVER (PARTITION BY facility_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return fill_days(daily, "facility_id", period, list(sources)).selectExpr(
        "*", f"avg(visits) {rolling_window} AS visits_7d_mean"
    )


def patient_moves(
    visits: DataFrame, archive: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Build edges whose ``weight`` counts how often a patient's next contact after ``source`` was at ``target``.

    Zero-weight self-loops ensure that every facility with a contact appears in the graph.
    """
    visited = (
        visits.unionByName(archive)
        .filter(IS_LIVE)
        .selectExpr("patient_id", "entered_at AS at", "facility_id")
    )
    admitted = admissions.filter(IS_LIVE).selectExpr(
        "patient_id", "admitted_at AS at", "facility_id"
    )
    contacts = filter_not_null(
        visited.unionByName(admitted), "patient_id", "at", "facility_id"
    )
    lag_aggs = {"came_from": last_before(F.col("facility_id"))}
    return (
        with_running_aggregates(
            contacts,
            ["patient_id"],
            ["at", "facility_id"],
            lag_aggs,
            combine=DataFrame.distinct,
        )
        .groupBy(
            *named(source="coalesce(came_from, facility_id)", target="facility_id")
        )
        .agg(*named(weight="count_if(came_from <> facility_id)"))
    )


def flow_rank(
    visits: DataFrame, archive: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Compute each facility's inbound and outbound moves and its PageRank, which is high for referral hubs."""
    moves = materialize(patient_moves(visits, archive, admissions), "patient-moves")
    move_counts = (
        moves.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (facility_id, arrived, departed)"
        )
        .groupBy("facility_id")
        .agg(*named(moves_in="sum(arrived)", moves_out="sum(departed)"))
    )
    return move_counts.join(
        page_rank(moves).withColumnRenamed("node", "facility_id"), "facility_id"
    )
