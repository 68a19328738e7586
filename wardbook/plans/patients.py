"""Cross-service patient analyses: activity summaries, high-frequency IDs and record linkage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wardbook.functions.sql import named
from wardbook.operators.graph import connected_components, star_links
from wardbook.operators.merge import union_all
from wardbook.operators.skew import frequent_values
from wardbook.plans.cohorts import IS_LIVE, STAY_KEYS, counted_visits, filter_not_null
from wardbook.plans.outpatient import IS_PRESCRIBED


def summarize_patient_activity(
    patients: DataFrame,
    visits: DataFrame,
    archive: DataFrame,
    admissions: DataFrame,
    requisitions: DataFrame,
) -> DataFrame:
    """Return one row per registered patient with counts of visits, stays, lab requests and facilities used."""
    keys = ["patient_id", "facility_id"]
    visit_events = counted_visits(visits, archive).selectExpr(
        *keys, "entered_at AS visit_at", f"{IS_PRESCRIBED} AS is_rx"
    )
    stay_events = (
        filter_not_null(admissions.filter(IS_LIVE), *STAY_KEYS)
        .select(*STAY_KEYS)
        .distinct()
        .selectExpr(*keys, "true AS is_stay")
    )
    lab_events = filter_not_null(requisitions, "request_no").selectExpr(
        *keys, "true AS is_request"
    )
    events = visit_events.unionByName(
        stay_events, allowMissingColumns=True
    ).unionByName(lab_events, allowMissingColumns=True)
    per_facility = filter_not_null(events, "patient_id").groupBy(*keys)
    activity = (
        per_facility.agg(
            *named(
                visits="count(visit_at)",
                rx_visits="count_if(is_rx)",
                last_visit_at="max(visit_at)",
                stays="count(is_stay)",
                lab_requests="count(is_request)",
            )
        )
        .groupBy("patient_id")
        .agg(
            *named(
                visits="sum(visits)",
                rx_visits="sum(rx_visits)",
                last_visit_at="max(last_visit_at)",
                stays="sum(stays)",
                lab_requests="sum(lab_requests)",
                facilities_used="count(facility_id)",
            )
        )
    )
    count_columns = [
        name for name in activity.columns if name not in ("patient_id", "last_visit_at")
    ]
    return (
        patients.select("patient_id")
        .join(activity, "patient_id", "left")
        .fillna(0, count_columns)
    )


def find_frequent_patients(
    activity_tables: Iterable[DataFrame], support_denominator: int = 1000
) -> DataFrame:
    """Find patient IDs that occur in more than ``1 / support_denominator`` of all rows, such as shared placeholders."""
    patient_ids = filter_not_null(
        union_all(df.select("patient_id") for df in activity_tables), "patient_id"
    )
    return frequent_values(patient_ids, "patient_id", support_denominator).toDF(
        "patient_id", "estimated_rows", "total_rows"
    )


def find_linked_patient_groups(
    patients: DataFrame, admissions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Group patient IDs that are transitively linked by shared health cards or admissions."""
    card_identifiers = patients.filter(IS_LIVE).selectExpr(
        "patient_id", "true AS is_card", "0L AS issuer", "health_card AS number"
    )
    admission_identifiers = union_all(
        df.filter(IS_LIVE).select(*STAY_KEYS) for df in (admissions, profiles)
    ).selectExpr(
        "patient_id",
        "false AS is_card",
        "facility_id AS issuer",
        "admission_no AS number",
    )
    identifiers = filter_not_null(
        card_identifiers.unionByName(admission_identifiers),
        "patient_id",
        "issuer",
        "number",
    )
    edges = star_links(identifiers, ["number", "issuer", "is_card"], "patient_id")
    return connected_components(edges).selectExpr(
        "node AS patient_id", "component AS group_id", "size AS group_size"
    )
