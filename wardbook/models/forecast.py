"""Daily outpatient visit forecasting."""

from pyspark.sql import DataFrame

from wardbook.functions.periods import DAY, Period
from wardbook.functions.sql import named
from wardbook.plans.outpatient import daily_visits
from wardbook.sources.scratch import materialize

# Visit count at which a facility's own weekday pattern gets the same weight as the network-wide prior.
_PATTERN_PRIOR_VISITS = 300


def forecast_visits(
    visits: DataFrame,
    archive: DataFrame,
    history: Period,
    horizon_days: int = 14,
    half_life_days: float = 35,
) -> DataFrame:
    """Return predicted, actual and seasonal naive visit counts per facility for the days after ``history``.

    The expected count is a weekly level, exponentially weighted with ``half_life_days``, times the
    weekday's share of the week. Shares for small facilities are shrunk towards the network's. The
    prediction is the median of a Poisson distribution with that mean, which minimises absolute error.
    """
    cutoff = f"DATE '{history.last}'"
    daily = daily_visits(
        visits, archive, Period(history.first, history.last + horizon_days * DAY)
    )
    series = materialize(
        daily.selectExpr("*", "weekday(day) AS weekday"), "daily-visits"
    )

    weekday_stats = (
        series.filter(f"day <= {cutoff}")
        .selectExpr(
            "*", f"pow(0.5, datediff({cutoff}, day) / {half_life_days}) AS weight"
        )
        .groupBy("facility_id", "weekday")
        .agg(
            *named(
                total="sum(visits)",
                mean="avg(visits)",
                recent_visits="sum(weight * visits)",
                recent_days="sum(weight)",
                naive_visits="max_by(visits, day)",
            )
        )
    )
    network_stats = weekday_stats.groupBy("weekday").agg(
        *named(network_mean="sum(mean)")
    )
    window = "OVER (PARTITION BY facility_id)"
    model = (
        weekday_stats.join(network_stats, "weekday")
        .selectExpr(
            "*",
            f"sum(total) {window} AS evidence",
            f"try_divide(mean, sum(mean) {window}) AS own_share",
            f"try_divide(network_mean, sum(network_mean) {window}) AS network_share",
        )
        .filter("evidence > 0")
        .selectExpr(
            "*",
            f"evidence * own_share + {_PATTERN_PRIOR_VISITS} * network_share AS pattern",
        )
        .selectExpr(
            "*",
            f"pattern * sum(recent_visits) {window} / sum(pattern * recent_days) {window} AS expected",
        )
    )
    poisson_median = (
        "if(expected < ln(2), 0, floor(expected + 1 / 3 - 0.02 / expected))"
    )
    return (
        series.filter(f"day > {cutoff}")
        .join(model, ["facility_id", "weekday"])
        .selectExpr(
            "facility_id",
            "day",
            "visits AS actual_visits",
            "naive_visits",
            f"double({poisson_median}) AS predicted_visits",
        )
    )
