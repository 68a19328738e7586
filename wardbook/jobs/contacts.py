"""Persisted daily contact summaries that roll up to exact distinct patient counts for any longer period."""

from datetime import date

from pyspark.sql import DataFrame

from wardbook.functions.periods import TimeLike, Period
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import contacts
from wardbook.schemas import BIGINT, DATE, TEXT, columns
from wardbook.sources.source import Source
from wardbook.sources.tables import VersionedTable

_SUMMARY_SCHEMA = columns(
    facility_id=BIGINT, service=TEXT, day=DATE, word=BIGINT, bits=BIGINT, nulls=BIGINT
)


class ContactSummaries:
    """The warehouse's contact summary table, partitioned by day."""

    def __init__(self, warehouse: Warehouse):
        self.table = VersionedTable(
            warehouse.folder / "contact_summaries", _SUMMARY_SCHEMA, partition_by="day"
        )

    def summarise(self, source: Source, period: Period | None = None) -> None:
        """Atomically overwrite the summaries for ``period`` (default: all days), clearing days left without contacts."""
        source = source.focused_on(period, contacts.CONTACT_TIMES) if period else source
        summaries = contacts.daily_summaries(
            {name: source.checked(name) for name in contacts.CONTACT_TIMES}, period
        )
        self.table.rewrite(lambda _: summaries, self._stored(period))

    def patients_served(self, period: Period | None = None) -> DataFrame:
        """Compute ``contacts.patients_served`` for ``period`` (default: all days) using only the stored summaries."""
        return contacts.patients_served(self.table.read(self._stored(period)))

    def turnover(self, as_of: TimeLike) -> DataFrame:
        """Compute ``contacts.turnover`` using only the stored summaries."""
        return contacts.turnover(self.table.read(), as_of)

    def _stored(self, period: Period | None) -> list[str] | None:
        if period is None:
            return None
        first, last = map(date.isoformat, (period.first, period.last))
        return [day for day in self.table.partitions() if first <= day <= last]
