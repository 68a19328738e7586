"""Tests for the models on held-out data. Patients in the record matching tests are synthetic."""

import random
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOW,
    assert_matches_sql,
    assert_rows_equal,
    records,
    collect_rows,
    connect_duckdb,
    table,
    write_tables,
)
from wardbook.functions.periods import Period, previous_month
from wardbook.models import forecast, peers, risk
from wardbook.plans import matching
from wardbook.plans.matching import find_duplicate_registrations
from wardbook.queries import predictions, predictions_sql
from wardbook.schemas import BIGINT, DOUBLE, columns
from wardbook.sources.local import from_rows
from wardbook.sources.source import ParquetSource
from wardbook.sources.scratch import materialize

DECEMBER = previous_month(NOW)


def roc_auc(scored_pdf, label_col):
    num_positives = scored_pdf[label_col].sum()
    rank_sum = scored_pdf["risk"].rank()[scored_pdf[label_col]].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(scored_pdf) - num_positives)
    )


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return ParquetSource(spark, data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement", "is_sound"),
    [
        (
            predictions.outpatient_volume_forecast,
            predictions_sql.FORECAST_DAYS,
            "predicted_visits BETWEEN 0 AND 1e6",
        ),
        (
            predictions.missing_summary_risk,
            predictions_sql.SUMMARY_OUTCOMES,
            "risk BETWEEN 0 AND 1",
        ),
        (
            predictions.length_of_stay_prediction,
            predictions_sql.STAY_LENGTHS,
            "predicted_days BETWEEN 1e-3 AND 1e3",
        ),
        (
            predictions.lab_delay_risk,
            predictions_sql.SAMPLE_OUTCOMES,
            "risk BETWEEN 0 AND 1",
        ),
        (
            predictions.facility_peer_groups,
            predictions_sql.ACTIVITY_MIX,
            "peer_group BETWEEN 0 AND 3",
        ),
    ],
    ids=["forecast", "summaries", "stays", "lab", "peers"],
)
def test_models_score_every_row_on_edge_case_data(
    spark, tmp_path, query, statement, is_sound
):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=7))
    scored_df = query(spark, data_dir)
    assert not scored_df.isEmpty()
    assert_matches_sql(
        scored_df.where(is_sound).drop(scored_df.columns[-1]), statement, data_dir
    )


@pytest.mark.parametrize(("size", "ratio"), [("sf0.01", 0.9), ("sf0.1", 0.85)])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, size, ratio):
    forecast_pdf = predictions.outpatient_volume_forecast(
        spark, str(data_root / size)
    ).toPandas()
    errors = (
        forecast_pdf[["predicted_visits", "naive_visits"]]
        .sub(forecast_pdf["actual_visits"], axis=0)
        .abs()
        .sum()
    )
    assert errors["predicted_visits"] <= ratio * errors["naive_visits"]


@pytest.mark.parametrize(
    ("query", "label", "size", "least_area"),
    [
        (predictions.missing_summary_risk, "summary_missing", "sf0.01", 0.6),
        (predictions.missing_summary_risk, "summary_missing", "sf0.1", 0.7),
        (predictions.lab_delay_risk, "is_delayed", "sf0.01", 0.8),
        (predictions.lab_delay_risk, "is_delayed", "sf0.1", 0.8),
    ],
)
def test_risk_scores_meet_minimum_auc_and_are_calibrated(
    spark, data_root, query, label, size, least_area
):
    scored_pdf = query(spark, str(data_root / size)).toPandas()
    assert roc_auc(scored_pdf, label) >= least_area
    assert abs(scored_pdf["risk"].mean() - scored_pdf[label].mean()) <= 0.05


@pytest.mark.parametrize(("size", "ratio"), [("sf0.01", 0.9), ("sf0.1", 0.85)])
def test_length_of_stay_prediction_beats_median_baseline(spark, data_root, size, ratio):
    ((median,),) = (
        connect_duckdb(data_root / size)
        .sql(predictions_sql.MEDIAN_EARLIER_STAY)
        .fetchall()
    )
    scored_pdf = predictions.length_of_stay_prediction(
        spark, str(data_root / size)
    ).toPandas()
    actual = scored_pdf["actual_days"]
    assert (scored_pdf["predicted_days"] - actual).abs().mean() <= ratio * (
        median - actual
    ).abs().mean()


@pytest.mark.parametrize(
    ("size", "ratio"), [("sf0.001", 0.6), ("sf0.01", 0.3), ("sf0.1", 0.3)]
)
def test_variance_within_peer_groups_is_well_below_total_variance(
    spark, data_root, size, ratio
):
    groups_pdf = predictions.facility_peer_groups(
        spark, str(data_root / size)
    ).toPandas()
    shares = groups_pdf[peers.SHARE_COLUMNS]
    residuals = shares - shares.groupby(groups_pdf["peer_group"]).transform("mean")
    assert set(groups_pdf["peer_group"]) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= ratio * (
        (shares - shares.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize(
    "shares", [[0.5] * 40 + [0.1, 0.2, 0.2000001], [0.5, 0.5, 0.7]]
)
def test_no_peer_group_is_empty_given_enough_distinct_points(spark, shares):
    schema = columns(facility_id=BIGINT, **dict.fromkeys(peers.SHARE_COLUMNS, DOUBLE))
    activity_mix_df = from_rows(
        spark,
        [
            (facility_id, share, 0.0, 0.0, 0.0)
            for facility_id, share in enumerate(shares)
        ],
        schema,
    )
    assert {
        row.peer_group for row in peers.assign_peer_groups(activity_mix_df).collect()
    } == set(range(len(set(shares))))


def test_future_visits_do_not_leak_into_forecast(sample):
    def collect_forecast(visits_df):
        training_period = Period.months("2023-07-01", "2023-12-01")
        return collect_rows(
            forecast.forecast_visits(
                visits_df, sample.table("visits_archive"), training_period
            ).drop("actual_visits")
        )

    visits_df = sample.table("visits")
    assert_rows_equal(
        collect_forecast(visits_df.where("year(entered_at) < 2024")),
        collect_forecast(visits_df),
    )


def test_documents_of_scored_stays_do_not_leak_into_summary_risk(sample):
    admissions_df = sample.table("admissions")
    profiles_df = sample.table("patient_profiles")
    scored_df = risk.missing_summary_risk(admissions_df, profiles_df, DECEMBER).drop(
        "summary_missing"
    )
    other_profiles_df = profiles_df.join(
        scored_df, ["facility_id", "admission_no", "patient_id"], "left_anti"
    )
    assert_rows_equal(
        risk.missing_summary_risk(admissions_df, other_profiles_df, DECEMBER).drop(
            "summary_missing"
        ),
        collect_rows(scored_df),
    )


def test_future_lab_results_do_not_leak_into_delay_risk(sample):
    requisitions_df = sample.table("requisitions")
    masked_df = requisitions_df.withColumn(
        "validated_at", F.expr("if(collected_at < '2023-11-30', validated_at, NULL)")
    )
    full_scores_df, masked_scores_df = (
        risk.lab_delay_risk(df, DECEMBER).drop("is_delayed")
        for df in (requisitions_df, masked_df)
    )
    assert_rows_equal(masked_scores_df, collect_rows(full_scores_df))


def test_registrations_match_across_spelling_variants(spark):
    patients = records(
        "patient_id full_name birth_date address",
        (1, "Tavori Melusk", "1980-01-02", "9 Skel Lane, Tupan"),
        (2, "  MELUSK, Távori ", "1980-01-02", None),
        (3, "Tavori Meluks", "1980-01-02", ""),
        (4, "Tavori T. Melusk", None, "9 SKEL LANE TUPAN"),
        (5, "Tavori Melusk", "1955-07-01", "4 Dorn Road, Tupan"),
        (6, "Brisel Okan", "1980-01-02", "NULL"),
        (7, "", "1980-01-02", "NULL"),
        (8, " ", "1980-01-02", " "),
        (9, "Zetra Melusk", "2010-03-04", "9 Skel Lane, Tupan"),
    )
    duplicates_df = find_duplicate_registrations(table(spark, "patients", patients))
    birth_date_rule = "name+birth_date"
    address_rule = "name+address"
    expected = [
        (1, [address_rule, birth_date_rule]),
        (2, [birth_date_rule]),
        (3, [birth_date_rule]),
        (4, [address_rule]),
    ]
    assert_rows_equal(
        duplicates_df, [(patient_id, 1, 4, rules) for patient_id, rules in expected]
    )


def test_matching_tolerates_one_typo_in_names_of_any_length(spark):
    long_name = " ".join(f"word{number}" for number in range(30_000))
    names = [
        long_name,
        long_name.upper(),
        f"{long_name} more",
        f"x{long_name[1:]}",
        long_name[-240:],
        f"{long_name[-240:-100]}{long_name[-99:]}",
    ]
    patients = [
        {"patient_id": n, "full_name": name, "birth_date": "1980-01-02"}
        for n, name in enumerate(names)
    ]
    duplicates_df = find_duplicate_registrations(table(spark, "patients", patients))
    assert_rows_equal(
        duplicates_df.select("patient_id", "person_id"),
        [(0, 0), (1, 0), (3, 0), (4, 4), (5, 4)],
    )


def test_candidate_pairs_are_verified_on_all_fields(spark):
    patients = records(
        "patient_id full_name birth_date address",
        (1, "Tavori Melusk", "2010-03-04", "9 Skel Lane"),
        (2, "Zetra Melusk", "2010-03-04", "9 Skel Lane"),
        (3, "Brisel Okan", "1950-06-07", "4 Dorn Road"),
        (4, "Brisel Okan", "1985-06-07", "4 Dorn Road"),
        (5, "Kenoin Drusal", None, "7 Pezho Close"),
        (6, "Kenoim Drusal", "1971-02-03", "7 Pezho Close"),
        (7, "Vemel Tredou", "1990-03-11", "12 Quom Street"),
        (8, "Vemel Tredou", "1990-11-03", "12 Quom St."),
        (9, "Vemel Tredou", None, "13 Quom Street"),
        (10, "Irovat Melusk", "2010-03-04", "9 Skel Lane"),
    )
    duplicates_df = find_duplicate_registrations(table(spark, "patients", patients))
    assert_rows_equal(
        duplicates_df.select("patient_id", "person_id"),
        [(5, 5), (6, 5), (7, 7), (8, 7)],
    )


def test_hot_key_is_matched_without_comparing_all_pairs(spark, small_hot_keys):
    names = ["Tavori Melusk", "Melusk Tavori", "Tavori Melsuk"]
    patients = [
        {"patient_id": n, "full_name": names[n % 3], "birth_date": "1900-01-01"}
        for n in range(3_000)
    ]
    duplicates_df = find_duplicate_registrations(table(spark, "patients", patients))
    assert_rows_equal(
        duplicates_df.groupBy("person_id", "registrations").count(), [(0, 3_000, 3_000)]
    )


def test_same_name_with_intermediate_birth_date_does_not_hide_match(spark):
    birth_dates = ["1980-03-12", "1980-03-17", "1980-08-12"]
    rows = [
        (n, "Ravi Kumar", birth_date, "12 Mill Road")
        for n, birth_date in enumerate(birth_dates)
    ]
    duplicates_df = find_duplicate_registrations(
        table(
            spark, "patients", records("patient_id full_name birth_date address", *rows)
        )
    )
    assert_rows_equal(duplicates_df, [(n, 0, 3, ["name+address"]) for n in range(3)])


def brute_force_matches(patients_df):
    details_df = materialize(matching._normalize_details(patients_df), "details")
    blocks_df = matching._build_blocks(details_df)
    pairs_df = (
        blocks_df.join(blocks_df.withColumnRenamed("patient_id", "b"), ["key", "rule"])
        .drop("key")
        .distinct()
    )
    other_details_df = details_df.select(
        F.col("patient_id").alias("b"), F.struct(*matching._DETAILS).alias("other")
    )
    pairs_df = (
        pairs_df.join(details_df, "patient_id")
        .join(other_details_df, "b")
        .where(F.struct(*matching._DETAILS) > F.col("other"))
    )
    clusters, rules = {}, {}
    for a, b, rule in (
        pairs_df.where(matching._is_same_person())
        .select("patient_id", "b", "rule")
        .collect()
    ):
        cluster = clusters.get(a, {a}) | clusters.get(b, {b})
        clusters.update(dict.fromkeys(cluster, cluster))
        for patient_id in (a, b):
            rules.setdefault(patient_id, set()).add(list(matching.MATCH_RULES)[rule])
    return [
        (n, min(cluster), len(cluster), sorted(rules[n]))
        for n, cluster in clusters.items()
    ]


def test_large_blocks_match_brute_force_clusters_and_rules(spark, monkeypatch):
    monkeypatch.setattr(matching, "_PAIRS_PER_LANE", 8)
    choose, rows = random.Random(1).choice, []
    for group in range(120):
        year, card = 1600 + 3 * group, 10 * group
        names = [
            "Tavori Melusk",
            "Melusk Tavori",
            "Tavori Melsuk",
            "Tavori Melus",
            "Irovat Melusk",
            "Zetra Okan",
            None,
        ]
        days = [
            "03-12",
            "03-12",
            "12-03",
            "12-03",
            "03-17",
            "03-22",
            "08-12",
            "02-03",
            "05-30",
        ]
        birth_dates = [*(f"{year}-{day}" for day in days), f"{year + 1}-03-12", None]
        addresses = [
            *(
                f"{group} {street}"
                for street in ("Skel Lane", "Skell Lane", "Leks Lane", "Dorn Road")
            ),
            None,
        ]
        for _ in range(3 + group % 10):
            rows.append(
                (
                    len(rows),
                    choose(names),
                    choose(birth_dates),
                    choose(addresses),
                    choose([card, card + 1, None]),
                )
            )
    for _ in range(300):
        birth_date = date(1950, 1, 1) + timedelta(choose(range(9_000)))
        rows.append((len(rows), "Ravi Kumar", str(birth_date), "12 Mill Road", None))
    patients_df = table(
        spark,
        "patients",
        records("patient_id full_name birth_date address health_card", *rows),
    )
    assert_rows_equal(
        find_duplicate_registrations(patients_df), brute_force_matches(patients_df)
    )


def test_null_birth_dates_match_all_same_name_records_in_large_address_block(
    spark, small_hot_keys
):
    birth_dates = [None] * 1_000 + [
        f"{year}-06-15" for year in range(1900, 2000, 2)
    ] * 20
    rows = [
        (n, "Ravi Kumar", birth_date, "12 Mill Road", n)
        for n, birth_date in enumerate(birth_dates)
    ]
    patients_df = table(
        spark,
        "patients",
        records("patient_id full_name birth_date address health_card", *rows),
    )
    assert_rows_equal(
        find_duplicate_registrations(patients_df)
        .groupBy("person_id", "registrations")
        .count(),
        [(0, 2_000, 2_000)],
    )


def test_matching_has_high_recall_with_health_cards_masked(spark, data_root):
    patients_df = ParquetSource(spark, data_root / "sf0.1").table("patients")
    duplicates_df = find_duplicate_registrations(
        patients_df.withColumn("health_card", F.lit(None).cast("decimal(20,0)"))
    )
    person_by_patient = dict(
        collect_rows(duplicates_df.select("patient_id", "person_id"))
    )
    ids_by_card_df = (
        patients_df.where("health_card IS NOT NULL")
        .groupBy("health_card")
        .agg(F.collect_list("patient_id"))
    )
    true_pairs = [
        pair for _, ids in ids_by_card_df.collect() for pair in combinations(ids, 2)
    ]
    matched_pairs = [
        (a, b)
        for a, b in true_pairs
        if person_by_patient.get(a, a) == person_by_patient.get(b, b)
    ]
    assert len(matched_pairs) >= 0.9 * len(true_pairs) > 0
    assert duplicates_df.agg(F.max("registrations")).first()[0] <= 6
