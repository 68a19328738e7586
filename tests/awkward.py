"""Small source tables, made up for the tests, that are as awkward as the real ones can get.

Ids come from tiny pools, so that keys collide and one of each holds a third of the rows. Times sit
on, and one microsecond beside, every boundary that a report draws. Any optional column may be null
and any row may repeat.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import NOW
from wardbook.schemas import SOURCE_TABLES

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "a,b",
    'say "x"',
    "back\\slash",
    "two\nlines",
    "cr\rlf\r\n",
    "#1",
    "é",
    "é",
    "😀",
]

_BASE_TIMESTAMPS = [
    datetime(2023, 7, 1),
    datetime(2023, 11, 1),
    # Ambiguous in New York: this local time occurs twice when DST ends.
    datetime(2023, 11, 5, 1, 30),
    *[datetime(2023, 12, 1)] * 3,
    *[datetime(2023, 12, 10, 8)] * 3,
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    NOW,
    NOW,
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(minutes=10),
    *(timedelta(days=days) for days in (1, 3, 7, 21, 30)),
]
# Before the Unix epoch, in New York's DST gap, and far in the future.
_OUTLIER_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 55, 0, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2033, 2, 28),
]

_NUMBER_FIELDS = ["", "7", "-7", "16.0", '"12"', '""', "007", "2147483647", "-0"]
_BAD_FIELDS = [
    "2147483648",
    "9223372036854775808",
    "1.5",
    "+1",
    " 1",
    "1e3",
    "١",
    '"',
    'a"b',
    '"a"b',
    "a\nb",
    "1,2",
]
_TIME_FIELDS = [
    "",
    "2023-03-12 02:30:00",
    "2024-02-29 23:59:59.000001",
    '"2023-12-01 00:00:00.5"',
]
_BAD_TIMES = [
    "2023-02-29 00:00:00",
    "2023-12-01 24:00:00",
    "2023-12-01",
    "2023-12-01T00:00:00",
    "2023-12-01 00:00:60",
]
_NOTE_FIELDS = ["", " padded ", '"a,""b""\r\nc"', "back\\", '"\\"', "NULL"]


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_int(max_value: int) -> int | None:
        return rng.choices([1, None, rng.randint(2, max_value)], [5, 1, 9])[0]

    def random_timestamp() -> datetime:
        if rng.random() < 0.05:
            return choice(_OUTLIER_TIMESTAMPS)
        return (
            choice(_BASE_TIMESTAMPS)
            + choice([1, -1]) * choice(_TIME_OFFSETS)
            + timedelta(microseconds=choice([0, 0, 0, 1, -1]))
        )

    column_generators = {
        "facility_id": lambda: skewed_int(5),
        "patient_id": lambda: skewed_int(12),
        "admission_no": lambda: skewed_int(14),
        "is_valid": lambda: choice([1] * 12 + [0, 2, None]),
        "profile_status": lambda: choice([2, 2, 1, 3, None]),
        "profile_type": lambda: choice([16, 16, 16, 15, None]),
        "health_card": lambda: choice(
            [
                None,
                *map(
                    Decimal, (2**53, 2**53 + 1, 2**63 + 2048, 10**20 - 1, -(2**60) - 1)
                ),
            ]
        ),
        "deposit": lambda: choice(
            [None, Decimal("0.00"), Decimal("-0.10"), Decimal("9999999999.99")]
        ),
        "birth_date": lambda: choice([None, date(1929, 5, 20), date(2020, 2, 29)]),
        "is_insured": lambda: choice([None, True, False]),
    }
    type_generators = {
        "bigint": lambda: skewed_int(size // 2),
        "int": lambda: skewed_int(4),
        "string": lambda: choice(EDGE_CASE_STRINGS),
        "timestamp_ntz": lambda: random_timestamp() if rng.random() < 0.9 else None,
    }

    def make_row(table_name: str, **overrides: object) -> dict:
        generated = {
            field.name: (
                column_generators.get(field.name)
                or type_generators[field.dataType.simpleString()]
            )()
            for field in SOURCE_TABLES[table_name]
            if field.name not in overrides
        }
        return generated | overrides

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def make_csv_record() -> str:
        fields = [
            *rng.choices(_NUMBER_FIELDS, k=7),
            choice(_TIME_FIELDS * 3 + _BAD_TIMES),
            choice(_NOTE_FIELDS),
        ]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = choice(_BAD_FIELDS)
        return ",".join(fields[: choice([9] * 15 + [0, 8])])

    patients = [
        make_row("patients", patient_id=patient_id)
        for patient_id in (*range(1, 11), *range(20, 26))
    ]
    outcomes = [
        make_row(
            "task_outcomes",
            outcome_id=outcome_id,
            run_id=rng.randint(1, size // 8),
            job_id=choice(["replication", "replication", "lab_monthly"]),
            task_id=choice(
                ["export", "export", "load", "load_primary", "load_secondary", "Load"]
            ),
            run_at=random_timestamp(),
            status=choice(
                ["succeeded", "succeeded", "failed", "failed", "skipped", "FAILED"]
            ),
            error_message=choice(
                [*EDGE_CASE_STRINGS, " row 12 of 345 \nlost", "row 6 of 7", "\nlate"]
            ),
            facility_id=choice([None, None, None, 1]),
            table_name=choice(["visits", "visits", "visits", "Visits", None]),
            target=choice(["primary", "secondary", None]),
            row_count=skewed_int(3),
        )
        for outcome_id in range(size)
    ]
    statistics = [
        make_row(
            "facility_stats",
            facility_id=rng.randint(1, 6),
            year=2023,
            month=choice([11, 12, 12]),
            snapshot_date=NOW.date() - timedelta(days=choice([0, 0, 1, 14])),
        )
        for _ in range(size // 10)
    ]
    catalog_entries = [
        *(
            (name, [f"_{column}" for column in SOURCE_TABLES[name].names], 100)
            for name in (
                "facilities",
                "patients",
                "patient_profiles",
                "patients_replica",
            )
        ),
        ("visits", SOURCE_TABLES["visits"].names[::-1], 100),
        ("visits", None, 100),
        ("visits\n", SOURCE_TABLES["visits"].names, 100),
        ("admissions", [*SOURCE_TABLES["admissions"].names[:-1], "ADMISSION_NO"], 100),
        ("requisitions", SOURCE_TABLES["requisitions"].names, None),
        ("beds", ["bed_no", None], 100),
        ("wards", ["a"], 100),
        ("wards", ["a", None], 100),
        ("", [], 100),
        (None, ["a"], 100),
    ]
    tables = {
        name: with_duplicates([make_row(name) for _ in range(size)])
        for name in (
            "visits",
            "visits_archive",
            "admissions",
            "patient_profiles",
            "requisitions",
        )
    }
    tables["visits_archive"] += rng.choices(tables["visits"], k=size // 10)
    return tables | {
        "facilities": [
            make_row("facilities", facility_id=facility_id)
            for facility_id in (1, 2, 3, 4, 9)
        ],
        "patients": patients,
        "patients_replica": with_duplicates(
            patients[5:13]
            + [
                make_row("patients", patient_id=skewed_int(12) or 30)
                for _ in range(size // 5)
            ]
        ),
        "sync_catalog": with_duplicates(
            [
                dict(zip(SOURCE_TABLES["sync_catalog"].names, entry))
                for entry in catalog_entries
            ]
        ),
        "facility_stats": with_duplicates(statistics),
        "staged_lines": [
            {"file_id": i // 57, "line_no": i % 57 + 1, "line_text": make_csv_record()}
            for i in range(size)
        ],
        "task_outcomes": with_duplicates(outcomes),
    }
