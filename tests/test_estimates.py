"""Tests that check approximate aggregates, audit sampling and PageRank against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations, pairwise
from math import ceil
from statistics import mean

import pytest

from tests.awkward import generate_edge_case_tables
from tests.brute_force import solve_page_rank
from tests.support import (
    assert_rows_equal,
    collect_rows,
    connect_duckdb,
    table,
    write_tables,
)
from wardbook.plans import estimates, stays
from wardbook.queries import lab_sql, network_sql, outpatient_sql, stays_sql
from wardbook.queries.lab import approx_lab_turnaround
from wardbook.queries.network import approx_shared_patients, facility_flow_rank
from wardbook.queries.outpatient import approx_distinct_patients
from wardbook.queries.stays import discharge_audit_sample
from wardbook.sources.source import ParquetSource


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=6)
    )


def run_reference_sql(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_distinct_patients_are_within_five_percent(spark, tables):
    exact_counts = {
        row[:5]: row[5]
        for row in run_reference_sql(tables, outpatient_sql.EXACT_DISTINCT_PATIENTS)
    }
    actual = collect_rows(approx_distinct_patients(spark, tables))
    assert_rows_equal([row[:5] for row in actual], exact_counts)
    assert all(
        abs(row[5] - exact_counts[row[:5]]) <= max(2, 0.05 * exact_counts[row[:5]])
        for row in actual
    )


def test_turnaround_percentile_rank_error_is_within_half_a_percent(spark, tables):
    turnarounds = {
        (level, group): minutes
        for level, group, minutes in run_reference_sql(
            tables, lab_sql.SORTED_TURNAROUNDS
        )
    }
    actual = collect_rows(approx_lab_turnaround(spark, tables))
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*group, len(minutes)) for group, minutes in turnarounds.items()],
    )
    for level, group, result_count, *percentiles in actual:
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert (
                bisect_left(turnarounds[level, group], estimate) / result_count
                <= quantile + 0.005
            )
            assert (
                bisect_right(turnarounds[level, group], estimate) / result_count
                >= quantile - 0.005
            )


def test_shared_patient_counts_are_exact_below_sketch_capacity(spark, tables):
    patients = {
        facility: set(ids)
        for facility, ids in run_reference_sql(tables, network_sql.FACILITY_PATIENTS)
    }
    expected = [
        (a, b, len(patients[a] & patients[b]))
        for a, b in combinations(sorted(patients), 2)
    ]
    assert_rows_equal(approx_shared_patients(spark, tables), expected)


def test_shared_patient_counts_are_within_tolerance_above_sketch_capacity(spark):
    id_ranges = {
        1: (0, 400_000),
        2: (360_000, 400_000),
        3: (200_000, 700_000),
        4: (900_000, 900_010),
    }
    requisitions = table(spark, "requisitions").select("facility_id", "patient_id")
    for facility, id_range in id_ranges.items():
        requisitions = requisitions.union(
            spark.range(*id_range).selectExpr(f"{facility}L", "id")
        )
    empty_df = table(spark, "visits")
    actual = collect_rows(
        estimates.shared_patients(
            empty_df, empty_df, table(spark, "admissions"), requisitions
        )
    )
    assert len(actual) == 6
    for a, b, estimate in actual:
        left = set(range(*id_ranges[a]))
        right = set(range(*id_ranges[b]))
        assert abs(estimate - len(left & right)) <= max(
            0.1 * len(left & right), 0.01 * len(left | right)
        )


def test_flow_rank_matches_reference_pagerank(spark, tables, small_hot_keys):
    contacts = run_reference_sql(tables, network_sql.ORDERED_CONTACTS)
    edge_counts = Counter(
        (a[2], b[2]) for a, b in pairwise(contacts) if a[0] == b[0] and a[2] != b[2]
    )
    facilities = {facility for _, _, facility in contacts}
    scores = solve_page_rank(
        [
            *((*edge, n) for edge, n in edge_counts.items()),
            *((f, f, 0) for f in facilities),
        ]
    )
    expected = [
        (
            f,
            *(
                sum(n for edge, n in edge_counts.items() if edge[endpoint] == f)
                for endpoint in (1, 0)
            ),
            scores[f],
        )
        for f in facilities
    ]
    assert_rows_equal(facility_flow_rank(spark, tables), expected)


def test_audit_sample_has_exact_size_per_facility(spark, tables, small_hot_keys):
    population = run_reference_sql(tables, stays_sql.DISCHARGED_STAYS)
    sample = collect_rows(discharge_audit_sample(spark, tables))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[0] for row in sample) == {
        row[0]: ceil(row[3] / 20) for row in population
    }


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    population = sorted(run_reference_sql(data_dir, stays_sql.DISCHARGED_STAYS))
    sample = collect_rows(discharge_audit_sample(spark, data_dir))
    relative_ranks = [
        (bisect_left(population, row) - bisect_left(population, row[:1]) + 0.5) / row[3]
        for row in sample
    ]
    assert len(sample) >= 500 and 0.45 <= mean(relative_ranks) <= 0.55

    admissions = ParquetSource(spark, data_dir).table("admissions")
    assert_rows_equal(
        stays.sample_stays_for_audit(admissions.unionByName(admissions).repartition(5)),
        sample,
    )
    assert (
        len(
            set(collect_rows(stays.sample_stays_for_audit(admissions, seed=1)))
            & set(sample)
        )
        < len(sample) / 4
    )
