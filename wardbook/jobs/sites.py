"""Load a central statistics table from multiple sites, each with its own source system and table and column names."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.codes import FAILED, SKIPPED, SUCCEEDED
from wardbook.functions.periods import TimeLike, previous_month, run_clock
from wardbook.functions.text import validate_identifier
from wardbook.jobs.audit import format_error
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import snapshot
from wardbook.plans.outcomes import LOAD_TASK
from wardbook.schemas import (
    ACTIVITY_TABLES,
    FACILITY_STATS,
    INT,
    REPORT_TIME_COLUMNS,
    TEXT,
    columns,
)
from wardbook.session import parallel_map
from wardbook.sources.source import Source
from wardbook.sources.tables import AppendTable

JOB_ID = "multi_site_statistics"

SITE_STATS_SCHEMA = StructType(
    columns(site=TEXT, attempt=INT).fields + FACILITY_STATS.fields
)


@dataclass(frozen=True)
class SiteLoad:
    """Result of one load attempt for a site. Sites loaded by an earlier attempt are skipped."""

    site: str
    status: str
    facilities: int = 0
    error: str | None = None


def get_site_statistics_table(warehouse: Warehouse) -> AppendTable:
    """Return the central table. Each site's daily rows form one batch, so appends are atomic and idempotent."""
    return AppendTable(warehouse.folder / "site_stats", SITE_STATS_SCHEMA)


def load_sites(
    sites: Mapping[str, Source],
    central_source: Source,
    warehouse: Warehouse,
    as_of: TimeLike | None = None,
    include_last_day: bool = False,
) -> list[SiteLoad]:
    """Append daily statistics for each site not yet loaded. ``central_source`` provides the facility master table.

    Sites load in parallel. A site with invalid tables or configuration is audited as failed without affecting the
    others; rerun for the same day once it is fixed. The ``attempt`` column records which run of the day wrote each row.
    """
    as_of, table = run_clock(as_of), get_site_statistics_table(warehouse)
    attempts_dir = warehouse.checkpoint(JOB_ID) / str(as_of.date())
    attempt = len(attempts_dir.names("")) + 1
    (attempts_dir / str(attempt)).create()

    def load_site(site: str) -> SiteLoad:
        batch_id = f"{as_of.date()}+{site}"
        audit_run = warehouse.audit.run(JOB_ID, as_of, batch_id)
        status = SKIPPED
        try:
            with audit_run.task(f"{LOAD_TASK}:{site}"):
                if not table.holds(batch_id):
                    source = sites[site].focused_on(
                        previous_month(as_of), REPORT_TIME_COLUMNS
                    )
                    tables = {name: source.checked(name) for name in ACTIVITY_TABLES}
                    tables["facilities"] = central_source.checked("facilities")
                    snapshot_df = snapshot.build_daily_snapshot(
                        tables, as_of, include_last_day=include_last_day
                    )
                    table.append(
                        snapshot_df.withColumns(
                            {"site": F.lit(site), "attempt": F.lit(attempt)}
                        ),
                        batch_id,
                    )
                    status = SUCCEEDED
                audit_run.record_facilities(table.read([batch_id]))
        except Exception as error:
            return SiteLoad(site, FAILED, error=format_error(error))
        return SiteLoad(site, status, table.rows_taken(batch_id))

    return parallel_map(
        warehouse.spark, load_site, [validate_identifier(site) for site in sites]
    )
