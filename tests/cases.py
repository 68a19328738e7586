"""Synthetic site data whose reports can be verified by hand. Facility 2 is missing from the master table."""

from tests.support import records
from wardbook.schemas import SOURCE_TABLES

FACILITIES = records("facility_id facility_name", (1, "North"), (3, "South"))

_VISIT_COLUMNS = "facility_id entered_at is_valid visit_type reg_flag confirm_status"

# The first two rows are counted. The rest cover, in order: last day of the month, before the reporting
# period, soft-deleted, unreported visit type, null visit type, null reg_flag, unknown facility.
LIVE_VISITS = records(
    _VISIT_COLUMNS,
    (1, "2023-12-01 00:00:00", 1, 1, 1, 2),
    (1, "2023-12-30 23:59:59", 1, 2, 0, None),
    (1, "2023-12-31 00:00:00", 1, 1, 1, 2),
    (1, "2023-11-30 23:59:59", 1, 1, 1, 2),
    (1, "2023-12-10 09:00:00", 0, 1, 1, 2),
    (1, "2023-12-10 09:00:00", 1, 3, 1, 2),
    (1, "2023-12-10 09:00:00", 1, None, 1, 2),
    (1, "2023-12-10 09:00:00", 1, 1, None, 2),
    (2, "2023-12-10 09:00:00", 1, 1, 1, 2),
)

# The first row is also in the live table and is counted twice.
ARCHIVED_VISITS = records(
    _VISIT_COLUMNS,
    (1, "2023-12-01 00:00:00", 1, 1, 1, 2),
    (1, "2023-12-11 09:00:00", 1, 1, 2, 2),
)

# Admission 100 has a corrected record and a second department; 102 and 103 span a month boundary; 104 is
# entered on the last day of the month; 105 is soft-deleted; 300 has no completed summary.
ADMISSIONS = records(
    "facility_id dept_code admission_no patient_id entered_at admitted_at discharged_at is_valid",
    (1, 10, 100, 1, "2023-12-02", "2023-12-02 08:00:00", "2023-12-05 10:00:00", 1),
    (1, 10, 100, 1, "2023-12-02", "2023-12-02 09:00:00", "2023-12-05 11:00:00", 1),
    (1, 20, 100, 1, "2023-12-02", "2023-12-02", "2023-12-05", 1),
    (1, None, 101, 2, "2023-12-03", "2023-12-03", None, 1),
    (1, 10, 102, 3, "2023-12-29", "2023-12-29", "2024-01-02", 1),
    (1, 10, 103, 4, "2023-12-01", "2023-11-30", "2023-12-04", 1),
    (1, 10, 104, 5, "2023-12-31", "2023-12-31", "2023-12-31", 1),
    (1, 10, 105, 6, "2023-12-06", "2023-12-06", "2023-12-07", 0),
    (2, 10, 200, 7, "2023-12-07", "2023-12-07", "2023-12-08", 1),
    (3, 10, 300, 8, "2023-12-07", "2023-12-07", "2023-12-08", 1),
)

# Of admission 103's summaries, one references the wrong patient and the other the wrong facility.
PROFILES = records(
    "facility_id admission_no patient_id profile_status profile_type is_valid",
    (1, 100, 1, 2, 16, 1),
    (1, 100, 1, 2, 16, 1),
    (1, 102, 3, 2, 16, 1),
    (1, 103, 99, 2, 16, 1),
    (2, 103, 4, 2, 16, 1),
    (2, 200, 7, 2, 16, 1),
    (3, 300, 8, 1, 16, 1),
    (3, 300, 8, 2, 15, 1),
    (3, 300, 8, 2, 16, 0),
)

# The last two rows were entered within ten minutes of the run time.
REQUISITIONS = records(
    "facility_id request_no required_at collected_at validated_at entered_at",
    (1, 1, "2023-12-01 00:00:00", "2023-12-01", "2023-12-02", None),
    (1, 1, "2023-12-05 00:00:00", None, None, None),
    (1, 2, "2023-12-31 23:59:59", None, "2024-01-03", None),
    (1, None, "2023-12-06 00:00:00", "2023-12-06", None, None),
    (1, 3, "2024-01-01 00:00:00", "2024-01-01", "2024-01-01", "2024-01-14 23:55:00"),
    (2, 4, "2023-12-07 00:00:00", "2023-12-07", None, "2024-01-14 23:56:00"),
)

STATISTICS = records(
    "facility_id year month total_visits snapshot_date",
    (1, 2023, 12, 70, "2024-01-14"),
    (1, 2023, 12, 80, "2024-01-15"),
    (1, 2023, 12, 81, "2024-01-15"),
    (3, 2023, 12, 90, "2024-01-15"),
)

SITE_TABLES = {
    "facilities": FACILITIES,
    "visits": LIVE_VISITS,
    "visits_archive": ARCHIVED_VISITS,
    "admissions": ADMISSIONS,
    "patient_profiles": PROFILES,
    "requisitions": REQUISITIONS,
    "facility_stats": STATISTICS,
    "sync_catalog": records(
        "table_name column_names scope_id",
        *(
            (name, SOURCE_TABLES[name].names, 100)
            for name in ("requisitions", "visits")
        ),
    ),
}
