"""Test the generic operators against brute-force results, with and without hot key handling."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.brute_force import connected_components, solve_page_rank
from tests.support import NOW, assert_rows_equal, collect_rows
from wardbook.functions.periods import HOUR, Period
from wardbook.operators import graph, joins, merge, ordered, skew
from wardbook.operators.columns import (
    conform_to_schema,
    empty_to_null,
    rename_by_position,
)
from wardbook.operators.series import fill_days
from wardbook.schemas import BIGINT, DATE, INT, TEXT, TIME, columns
from wardbook.sources.local import from_rows


def make_bigint_df(spark, column_names, rows):
    return from_rows(
        spark, rows, columns(**dict.fromkeys(column_names.split(), BIGINT))
    )


@pytest.fixture(params=["plain", "skewed"])
def chance(request):
    if request.param == "skewed":
        request.getfixturevalue("small_hot_keys")
    return random.Random(7)


def random_skewed_key(rng):
    return rng.choices([1, None, rng.randint(2, 40)], [4, 2, 4])[0]


def random_hour(rng):
    return NOW + rng.randint(0, 60) * HOUR


def test_frequent_values_are_exact(spark):
    values = [*range(1000, 1879), *[1] * 100, *[2] * 11, *[3] * 10]
    df = make_bigint_df(spark, "x", [(value,) for value in values])
    assert_rows_equal(
        skew.frequent_values(df, "x", one_in=100), [(1, 100, 1000), (2, 11, 1000)]
    )
    assert_rows_equal(skew.frequent_values(df, "x", one_in=5), [])


def test_hot_keys_require_large_share_and_row_count(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 20000) AS key")
    assert_rows_equal(df.where(skew.hot_key_predicate(df, ["key"])).distinct(), [(-1,)])
    assert skew.hot_key_predicate(df.where("key >= 0"), ["key"]) is None
    assert (
        skew.hot_key_predicate(spark.range(100).selectExpr("1 AS key"), ["key"]) is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, chance, how):
    df = make_bigint_df(
        spark,
        "key x",
        [(random_skewed_key(chance), chance.randint(0, 3)) for _ in range(300)],
    )
    lookup_df = make_bigint_df(
        spark, "key y", [(None, 0), *((key, -key) for key in range(1, 30, 2))]
    )
    assert_rows_equal(
        skew.lookup_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark):
    df = make_bigint_df(spark, "key", [])
    with pytest.raises(ValueError, match="full"):
        skew.lookup_join(df, df, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        skew.lookup_join(df, df.selectExpr("int(key) AS key"), ["key"])


def test_running_aggregates_cover_all_preceding_and_following_rows_per_key(
    spark, chance
):
    # Most values are null, so the nearest non-null value is often several ranges away.
    rows = [
        (
            random_skewed_key(chance),
            position,
            position if chance.random() < 0.05 else None,
        )
        for position in range(600)
    ]
    value_col = F.col("x")
    aggregates = {
        "a": ordered.sum_before(value_col),
        "b": ordered.sum_after(value_col),
        "c": ordered.last_before(value_col),
        "d": ordered.first_after(value_col),
    }
    expected = []
    for key, position, value in rows:
        before = [x for k, p, x in rows if k == key and p < position and x is not None]
        after = [x for k, p, x in rows if k == key and p > position and x is not None]
        expected.append(
            (
                key,
                position,
                value,
                sum(before),
                sum(after),
                max(before, default=None),
                min(after, default=None),
            )
        )
    chance.shuffle(rows)
    assert_rows_equal(
        ordered.with_running_aggregates(
            make_bigint_df(spark, "key place x", rows), ["key"], ["place"], aggregates
        ),
        expected,
    )


def test_with_row_numbers_distributes_hot_key_across_tasks(spark):
    df = spark.range(400_000).selectExpr(
        "1 AS key", "id", "sha2(string(id), 512) AS ballast"
    )
    numbered_df = ordered.with_row_numbers(df, ["key"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    task_stats_df = numbered_df.groupBy("task").agg(
        F.count("*"),
        F.expr("every(position = id + 1 AND group_size = 400000)"),
        F.max("ballast"),
    )
    row_counts, numbering_checks, _ = zip(
        *collect_rows(task_stats_df.drop("task").orderBy(F.col("max(ballast)"))),
        strict=True,
    )
    assert all(numbering_checks)
    assert max(row_counts) < sum(row_counts) / 2


def test_as_of_join_matches_latest_event_within_tolerance(spark, chance):
    left_rows = [
        (random_skewed_key(chance), row_id, random_hour(chance))
        for row_id in range(200)
    ]
    events = {
        (random_skewed_key(chance), random_hour(chance)): chance.choice([None, i])
        for i in range(60)
    }
    expected = []
    for key, row_id, time in left_rows:
        candidates = [
            (t, x)
            for (k, t), x in events.items()
            if key and k == key and time - 3 * HOUR <= t <= time
        ]
        expected.append((key, row_id, time, *max(candidates, default=(None, None))))
    result_df = joins.as_of_join(
        from_rows(spark, left_rows, columns(key=BIGINT, number=INT, asked=TIME)),
        from_rows(
            spark,
            [(*event, x) for event, x in events.items()],
            columns(key=BIGINT, seen=TIME, x=INT),
        ),
        ["key"],
        "asked",
        "seen",
        3 * HOUR,
    )
    assert_rows_equal(result_df, expected)


def test_interval_sums_include_both_bounds(spark, chance):
    intervals = [
        (
            random_skewed_key(chance),
            row_id,
            random_hour(chance),
            random_hour(chance) if row_id else None,
        )
        for row_id in range(150)
    ]
    points = [
        (random_skewed_key(chance), random_hour(chance), chance.randint(1, 9))
        for _ in range(300)
    ]
    expected = [
        (
            key,
            row_id,
            start,
            end,
            sum(
                x
                for k, t, x in points
                if key and end and k == key and start <= t <= end
            ),
        )
        for key, row_id, start, end in intervals
    ]
    result_df = joins.interval_sums(
        from_rows(
            spark, intervals, columns(key=BIGINT, number=INT, start=TIME, stop=TIME)
        ),
        from_rows(spark, points, columns(key=BIGINT, time=TIME, x=BIGINT)),
        ["key"],
        ("start", "stop"),
        "time",
        ["x"],
    )
    assert_rows_equal(result_df, expected)


def test_update_where_with_and_without_keys(spark):
    target_df = make_bigint_df(
        spark,
        "facility month day x",
        [(1, 12, 15, 0), (3, 12, 15, 0), (3, 12, 15, 0), (1, 12, 14, 0)],
    )
    updates_df = make_bigint_df(spark, "facility month x", [(1, 12, 4), (1, 1, 9)])

    def get_updated_values(updates_df, keys):
        result_df = merge.update_where(
            target_df, updates_df, ["x"], keys, F.col("day") == 15, order_by=["month"]
        )
        return [row.x for row in result_df.orderBy(F.desc("day"), "facility").collect()]

    assert get_updated_values(updates_df, []) == [4, 4, 4, 0]
    assert get_updated_values(updates_df, ["facility", "month"]) == [4, 0, 0, 0]
    assert get_updated_values(updates_df.where("false"), []) == [0, 0, 0, 0]
    assert get_updated_values(
        make_bigint_df(spark, "facility month x", [(3, 12, None)]), ["facility"]
    ) == [0, None, None, 0]


def test_replace_by_key_treats_null_as_a_key(spark):
    target_df = make_bigint_df(
        spark, "key x", [(1, 1), (1, 2), (None, 3), (2, 4), (2, 4)]
    )
    updates_df = make_bigint_df(spark, "key x", [(1, 5), (None, 6), (3, 7)])
    assert_rows_equal(
        merge.replace_by_key(target_df, updates_df, ["key"]),
        [(1, 5), (None, 6), (2, 4), (2, 4), (3, 7)],
    )


def test_columns_are_cleaned_renamed_and_conformed_to_schema(spark):
    df = from_rows(spark, [("", " ")], columns(a=TEXT, b=TEXT))
    renamed_df = rename_by_position(empty_to_null(df), ["b", "a"])
    conformed_df = conform_to_schema(
        renamed_df,
        columns(a=TEXT, b=TEXT, c=INT, d=DATE),
        {"c": F.lit(1), "a": F.lit("unused")},
    )
    assert collect_rows(conformed_df) == [(" ", None, 1, None)]
    with pytest.raises(ValueError, match="1 names were given for 2 columns"):
        rename_by_position(df, ["a"])


def test_fill_days_adds_zeros_before_between_and_after(spark):
    start_date = date(2024, 2, 27)
    counts = [(1, date(2024, 2, 28), 5), (1, date(2024, 3, 1), 7)]
    daily_df = from_rows(spark, counts, columns(key=INT, day=DATE, n=BIGINT))
    expected = [
        (1, start_date + timedelta(days=offset), n)
        for offset, n in enumerate([0, 5, 0, 7, 0])
    ]
    assert_rows_equal(
        fill_days(daily_df, "key", Period(start_date, date(2024, 3, 2)), ["n"]),
        expected,
    )


def test_star_links_connect_each_member_to_group_minimum(spark, chance):
    members = [*((1, node) for node in range(10, 200)), (1, 10), (2, 5), (3, 7), (3, 6)]
    expected = [*((1, 10, node) for node in range(11, 200)), (3, 6, 7)]
    assert_rows_equal(
        graph.star_links(make_bigint_df(spark, "tie node", members), ["tie"], "node"),
        expected,
    )


def test_connected_components_on_chains_stars_and_random_edges(spark, small_hot_keys):
    rng = random.Random(3)
    edges = [
        *((node, node + 1) for node in range(60)),
        *pairwise(rng.sample(range(2000, 2500), 500)),
        *((1000, node) for node in range(900, 1100)),
        *((rng.randint(-150, -1), rng.randint(-150, -1)) for _ in range(90)),
    ]
    component_by_node = connected_components(edges)
    sizes = Counter(component_by_node.values())
    result_df = graph.connected_components(make_bigint_df(spark, "a b", edges))
    assert_rows_equal(
        result_df.select("node", "component", "size"),
        [(node, root, sizes[root]) for node, root in component_by_node.items()],
    )


def test_connected_components_ignore_self_loops_and_duplicate_edges(spark):
    result_df = graph.connected_components(
        make_bigint_df(spark, "a b", [(1, 2), (2, 1), (3, 2), (5, 5), (8, 9)])
    )
    assert_rows_equal(
        result_df.select("node", "component"), [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]
    )


def test_page_rank_matches_exact_solution_with_salted_hubs(spark, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_LANE", 2)
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 5), (3, 4, 2), (4, 4, 0), (5, 5, 0)]
    result_df = graph.page_rank(make_bigint_df(spark, "source target weight", edges))
    assert dict(collect_rows(result_df)) == pytest.approx(
        solve_page_rank(edges, damping=0.85), abs=1e-13
    )


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_apply_per_key_keeps_task_size_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 400, raising=False)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    # Key -1 is too rare to be hot at the session's partition count, but still grows past the per-task row limit.
    df = spark.range(size).selectExpr("id", "if(id % 20 = 0, -1, id DIV 4) AS key")
    result_pdf = skew.apply_per_key(
        df,
        ["key"],
        lambda partitioned_df: partitioned_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ),
    ).toPandas()
    assert sorted(result_pdf["id"]) == list(range(size))
    assert (
        result_pdf[result_pdf["key"] >= 0].groupby("key")["task"].nunique().max() == 1
    )
    assert result_pdf["task"].value_counts().max() <= 2 * 400
