import numpy as np
import pytest
from pyspark.sql import functions as F

from spendprint.operators.joins import (
    route_by_key_size,
    null_safe_join,
    skew_aware_join,
)
from spendprint.operators.ordering import (
    SLICE,
    assign_slices,
    with_position,
    with_running_totals,
)
from spendprint.operators.quantiles import compute_quantile_cuts
from tests import brute_force
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    keys = rng.choice(np.array(["hot", "hot", "hot", None, "a", "b"], object), 600)
    return [
        (key, index, int(rng.integers(-5, 50)))
        for index, key in enumerate([*keys, "alone"])
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "key string, at int, weight int")


def test_running_totals_accumulate_across_slices(skewed, skewed_rows):
    expected = []
    for key, index, weight in skewed_rows:
        group_rows = [
            (other_index, other_weight)
            for other_key, other_index, other_weight in skewed_rows
            if other_key == key
        ]
        preceding_total = sum(
            other_weight
            for other_index, other_weight in group_rows
            if other_index > index
        )
        expected.append(
            (
                key,
                index,
                weight,
                preceding_total,
                sum(other_weight for _, other_weight in group_rows),
            )
        )
    assert_same_rows(
        with_running_totals(skewed, ["key"], [F.desc("at")], ["weight"]), expected
    )


def test_positions_are_global_without_group_keys(skewed, skewed_rows):
    ranked_df = with_position(skewed, [], ["at"]).select("at", "position", "group_size")
    assert_same_rows(
        ranked_df, [(index, index + 1, len(skewed_rows)) for _, index, _ in skewed_rows]
    )


def test_hot_key_is_split_across_slices(skewed):
    slice_counts_df = (
        assign_slices(skewed, ["key"], ["at"])
        .where("key = 'hot'")
        .groupBy(SLICE)
        .count()
    )
    assert slice_counts_df.count() > 1


@pytest.mark.parametrize("size", [1, 2, 9, 10, 11, 137])
def test_quantile_cuts_are_exact(spark, size):
    values = np.random.default_rng(size).integers(0, 12, size).astype(float).tolist()
    rows = [(value, None) for value in [*values, None, float("nan")]]
    cuts = compute_quantile_cuts(
        spark.createDataFrame(rows, "x double, blank double"), ["x", "blank"], 10
    )
    assert cuts == {"x": brute_force.quantile_cuts(values, 10), "blank": []}


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "limits",
    [{}, {"broadcast_bytes": 0}, {"broadcast_bytes": 0, "hot_key_rows": 50}],
    ids=["small", "large", "salted"],
)
def test_skew_aware_join_matches_reference_join_for_every_strategy(
    spark, skewed, skewed_rows, how, limits
):
    dimension_rows = [
        ("hot", "first"),
        ("hot", "second"),
        (None, "unknown"),
        ("a", "third"),
        ("unused", "fourth"),
    ]
    expected = []
    for row in skewed_rows:
        matches = [name for key, name in dimension_rows if key == row[0]]
        expected += [
            (*row, name) for name in matches or ([None] if how == "left" else [])
        ]
    dimension_df = spark.createDataFrame(dimension_rows, "key string, name string")
    assert_same_rows(
        skew_aware_join(skewed, dimension_df, ["key"], how, **limits), expected
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, a int")
    right_df = spark.createDataFrame([(None, 3)], "key string, b int")
    assert_same_rows(
        null_safe_join(left_df, right_df, ["key"], "left"),
        [(None, 1, 3), ("", 2, None)],
    )


def test_broadcast_size_estimate_includes_nested_strings(spark, skewed):
    nested_df = spark.range(3).selectExpr(
        "string(id) AS key", "struct(array(repeat('x', 1000), NULL)) AS notes"
    )
    for limit, is_broadcast in ((2000, False), (4000, True)):
        plan = (
            skew_aware_join(skewed, nested_df, ["key"], broadcast_bytes=limit)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        assert ("broadcast" in plan) == is_broadcast


@pytest.mark.parametrize("most_listed_keys", [32, 0])
def test_routes_each_row_to_exactly_one_branch(
    skewed, skewed_rows, monkeypatch, most_listed_keys
):
    monkeypatch.setattr(
        "spendprint.operators.joins._MOST_LISTED_KEYS", most_listed_keys
    )
    routed_df = route_by_key_size(
        skewed,
        ["key"],
        ordinary=lambda df: df.withColumn("is_hot", F.lit(False)),
        hot=lambda df: df.withColumn("is_hot", F.lit(True)),
        hot_key_rows=200,
    )
    assert_same_rows(routed_df, [(*row, row[0] == "hot") for row in skewed_rows])
