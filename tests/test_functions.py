"""Column expressions. All texts, including the broken CSV records, are made up for the tests."""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.support import NOW, at, collect_rows
from wardbook.functions import periods, text
from wardbook.functions.csv_records import parse_csv_records
from wardbook.functions.numbers import loses_precision_as_double, rounded_percent
from wardbook.functions.periods import Period
from wardbook.schemas import BIGINT, DATE, INT, TEXT, TIME, columns
from wardbook.sources.local import from_rows


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate the expression for each input value, exposed as column ``x``."""
    df = from_rows(spark, [(value,) for value in values], columns(x=data_type))
    return [value for (value,) in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("as_of", "first", "last"),
    [
        ("2024-01-15", date(2023, 12, 1), date(2023, 12, 31)),
        ("2024-03-31 23:59:59", date(2024, 2, 1), date(2024, 2, 29)),
        (date(2023, 3, 1), date(2023, 2, 1), date(2023, 2, 28)),
    ],
)
def test_previous_month(as_of, first, last):
    assert periods.previous_month(as_of) == Period(first, last)
    assert periods.previous_month(as_of, include_last_day=False) == Period(
        first, last - timedelta(days=1)
    )


def test_run_clock_uses_home_time_zone():
    assert periods.run_clock(datetime(2024, 1, 14, 18, 30, tzinfo=UTC)) == NOW
    local_now = datetime.now(ZoneInfo("Asia/Kolkata")).replace(tzinfo=None)
    assert abs(periods.run_clock() - local_now) < timedelta(minutes=1)


def test_run_label_round_trips():
    timestamp = at("2024-01-15 01:02:03.000004")
    assert periods.run_clock(periods.format_run_label(timestamp)) == timestamp


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period.months("2024-02-01", "2024-01-01")


def test_lookback_window_bounds_are_inclusive(spark):
    times = [
        "2024-01-14 23:49:59.999999",
        "2024-01-14 23:50",
        "2024-01-15 00:00",
        "2024-01-15 00:00:00.000001",
    ]
    in_window = periods.in_lookback_window("x", NOW, timedelta(minutes=10))
    assert evaluate_expression(spark, in_window, TIME, [*map(at, times), None]) == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    times = [at("2023-03-12 02:39:59.5"), at("1969-12-31 23:55:00")]
    floored = evaluate_expression(
        spark, periods.floor_time("x", timedelta(minutes=10)), TIME, times
    )
    assert floored == [at("2023-03-12 02:30"), at("1969-12-31 23:50")]
    assert evaluate_expression(
        spark, text.format_timestamp_seconds("x"), TIME, times
    ) == ["2023-03-12 02:39:59", "1969-12-31 23:55:00"]
    dst_df = from_rows(
        spark,
        [(at("2023-03-12 01:00"), at("2023-03-12 04:30"))],
        columns(a=TIME, b=TIME),
    )
    assert collect_rows(dst_df.select(periods.elapsed("a", "b", periods.HOUR))) == [
        (3.5,)
    ]


def test_rounded_percent_is_exact_and_rounds_half_up(spark):
    pairs_df = spark.range(121 * 121).selectExpr(
        "id DIV 121 AS part", "id % 121 AS whole"
    )
    for part, whole, percent in pairs_df.select(
        "*", rounded_percent("part", "whole")
    ).collect():
        assert percent == (
            int(Fraction(100 * part, whole) + Fraction(1, 2)) if whole else None
        )


@given(st.lists(st.integers(-(10**34) + 1, 10**34 - 1), min_size=20))
def test_loses_precision_as_double_compares_exact_values(spark, samples):
    edge_cases = [
        sign * (2**power + offset)
        for sign in (1, -1)
        for power in (53, 62, 63, 64)
        for offset in (-1, 0, 1, 2048)
    ]
    numbers = [
        *samples,
        *(int(float(number // 2)) for number in samples),
        *edge_cases,
        10**22,
        10**23,
    ]
    actual = evaluate_expression(
        spark, loses_precision_as_double("x"), DecimalType(34, 0), map(Decimal, numbers)
    )
    assert actual == [int(float(number)) != number for number in numbers]


def test_identifiers_require_full_match(spark):
    names = ["visits", "_1", "1a", "a b", "a\n", "é", "", None]
    assert evaluate_expression(spark, text.is_identifier(F.col("x")), TEXT, names) == [
        True,
        True,
        *[False] * 6,
    ]
    with pytest.raises(ValueError, match="not a plain identifier"):
        text.validate_identifier("../visits")


def test_error_signature_masks_numbers_in_first_line(spark):
    messages = [
        "  lost 12 of 345 rows \r\nat line 7",
        "\tkept",
        "\nsecond line",
        "",
        None,
    ]
    expected = ["lost # of # rows", "\tkept", "(none)", "(none)", "(none)"]
    assert (
        evaluate_expression(spark, text.error_signature("x"), TEXT, messages)
        == expected
    )


def test_normalize_words_ignores_case_accents_and_punctuation(spark):
    names = ['  "RÉNA",\tvelo-Tor ', "Réna Velo Tor", "झोलथुभ 12"]
    expected = [["rena", "velo", "tor"], ["rena", "velo", "tor"], ["झोलथुभ", "12"]]
    assert (
        evaluate_expression(spark, text.normalize_words(F.col("x")), TEXT, names)
        == expected
    )


def test_fuzzy_match_allows_at_most_one_typo(spark):
    spellings = ["tavori", "tavri", "taovri", "tavoli", "tovari x"]
    reference_sql = "array('tavori')"
    input_sql = "split(x, ' ')"
    candidate_sql = f"arrays_overlap({text.letter_hash_sums_sql(reference_sql)}, {text.letter_hash_sums_sql(input_sql)})"
    is_match = F.expr(
        f"{candidate_sql} AND {text.within_one_typo_sql(reference_sql, input_sql)}"
    )
    assert evaluate_expression(spark, is_match, TEXT, spellings) == [
        True,
        True,
        True,
        True,
        False,
    ]


RECORD_SCHEMA = columns(wide=BIGINT, narrow=INT, time=TIME, note=TEXT)


def bound(spark, lines):
    df = from_rows(spark, [(line,) for line in lines], columns(line=TEXT))
    return collect_rows(parse_csv_records(df, "line", RECORD_SCHEMA).drop("line"))


def test_csv_records_are_parsed_losslessly(spark):
    long_note = 'x"",\n' * 50_000
    assert bound(
        spark,
        [
            '9007199254740993.0,"-7",2023-03-12 02:30:00.000001," a\\,""b""\r\n"',
            '-9223372036854775808,0000000000000000000000016.0,"",\\',
            f',,,"{long_note}"',
        ],
    ) == [
        (
            "loaded",
            9007199254740993,
            -7,
            at("2023-03-12 02:30:00.000001"),
            ' a\\,"b"\r\n',
        ),
        ("loaded", -(2**63), 16, None, "\\"),
        ("loaded", None, None, None, long_note.replace('""', '"')),
    ]


@pytest.mark.parametrize(
    ("status", "lines"),
    [
        (
            "bad_shape",
            [
                None,
                "",
                ",,",
                ",,,,",
                ',,,"open',
                ',,,a"b',
                ',,,"a"b',
                ',,, "a"',
                ",,,a\n",
                "x,,x,a\rb",
            ],
        ),
        (
            "bad_number",
            [
                "9223372036854775808,,,",
                ",2147483648,,",
                "1.5,,x,",
                "+1,,,",
                " 1,,,",
                '"1\n",,,',
                "-,,,",
            ],
        ),
        (
            "bad_time",
            [
                ",,2023-02-29 00:00:00,",
                ",,2023-12-01,",
                ",,2023-12-01 00:00:00.1234567,",
                ",,now,",
            ],
        ),
    ],
)
def test_malformed_records_report_first_error_with_null_fields(spark, status, lines):
    assert bound(spark, lines) == [(status, None, None, None, None)] * len(lines)


typed_rows = st.tuples(
    st.integers(-(2**63), 2**63 - 1), st.integers(-9, 9), st.datetimes(), st.text()
)


@given(st.lists(typed_rows, min_size=30))
def test_python_csv_writer_output_round_trips(spark, rows):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    assert bound(spark, map(to_csv_line, rows)) == [
        ("loaded", *row[:3], row[3] or None) for row in rows
    ]


def test_csv_parser_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="day"):
        parse_csv_records(
            from_rows(spark, [], columns(line=TEXT)), "line", columns(day=DATE)
        )
