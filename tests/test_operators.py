"""Test the skew-resistant operators against brute-force reference implementations."""

import itertools
import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct, floor, spark_partition_id, when

from marketlake.operators import joins, similarity
from marketlake.operators.components import connected_components
from marketlake.operators.keyed import get_latest_by_key
from marketlake.operators.median import exact_median
from marketlake.operators.ranges import find_gaps, merge_ranges
from marketlake.operators.similarity import find_similar_pairs
from marketlake.operators.vectors import Vectors
from marketlake.operators.versions import versions
from marketlake.session import apply_conf_defaults
from marketlake.storage import materialize
from tests.helpers import explain_plan, rows, table

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
prices = st.sampled_from([None, 1.0, 1004.0])


def find_consecutive_ranges(numbers):
    groups = itertools.groupby(
        enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0]
    )
    return [(run[0][1], run[-1][1]) for run in (list(group) for _, group in groups)]


@few_examples
@given(
    st.lists(st.tuples(st.sampled_from(["a", "A", "a "]), prices, prices), min_size=1)
)
def test_latest_by_key_returns_entire_latest_row_across_partitions(spark, writes):
    records = [
        (key, row_id, low, high) for row_id, (key, low, high) in enumerate(writes)
    ]
    df = table(
        spark, "key string, id long, low double, high double", *records
    ).repartition(3)
    expected = sorted({row[0]: row for row in records}.values())
    assert rows(get_latest_by_key(df, ["key"], ["id"])) == expected
    assert (
        rows(get_latest_by_key(df, ["key"], [floor(col("id") / 2), col("id") % 2]))
        == expected
    )


@pytest.fixture
def skewed(spark):
    """Return 12,000 fact rows (1/3 with key 0, 1/6 with a null key) and a dimension table."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    fact_df = spark.range(12_000, numPartitions=16).withColumn("key", key)
    return fact_df, spark.range(0, 500, 2).select(
        col("id").alias("key"), (-col("id")).alias("detail")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(skewed, nothing_is_small, how):
    fact_df, dim_df = skewed
    joined_df = joins.balanced_join(fact_df, dim_df, ["key"], how, rows_per_task=250)
    assert rows(joined_df) == rows(fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize(
    "reshape",
    [lambda df: df.coalesce(1), lambda df: df.drop("id")],
    ids=["all in one partition", "equal copies"],
)
def test_balanced_join_distributes_hot_and_null_keys_across_tasks(
    spark, skewed, nothing_is_small, reshape
):
    fact_df, dim_df = skewed
    with apply_conf_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = joins.balanced_join(
            reshape(fact_df), dim_df, ["key"], "left", rows_per_task=250
        )
        with_task_df = joined_df.withColumn("task", spark_partition_id())
        tasks_per_key = dict(
            rows(with_task_df.groupBy("key").agg(count_distinct("task")))
        )
    assert tasks_per_key.pop(0) >= 5 and tasks_per_key.pop(None) >= 5
    assert set(tasks_per_key.values()) == {1}


@pytest.mark.parametrize(("limit", "shuffles"), [(10**6, False), (10, True)])
def test_lookup_broadcasts_only_below_size_threshold(
    spark, skewed, monkeypatch, limit, shuffles
):
    fact_df, dim_df = skewed
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", limit)
    with apply_conf_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        joined_df = joins.lookup(fact_df, dim_df, ["key"])
        assert ("SortMergeJoin" in explain_plan(joined_df)) == shuffles
        assert rows(joined_df) == rows(fact_df.join(dim_df, "key", "left"))


def test_as_of_join_matches_latest_row_on_or_before_day(spark):
    left_df = table(
        spark, "key string, day int", ("a", 1), ("a", 2), ("a", 4), ("a", 9), ("b", 9)
    )
    right_df = table(
        spark,
        "key string, day int, price int",
        ("a", 2, 20),
        ("a", 5, None),
        ("c", 1, 1),
    )
    assert rows(joins.join_as_of(left_df, right_df, "key", "day")) == [
        ("a", 1, None),
        ("a", 2, 20),
        ("a", 4, 20),
        ("a", 9, None),
        ("b", 9, None),
    ]


@few_examples
@given(st.lists(st.integers(1020, 1030) | st.integers(0, 5000), min_size=1))
def test_find_gaps_returns_missing_ranges(spark, numbers):
    df = table(spark, "key int, n long", *((1, number) for number in numbers))
    missing = set(range(min(numbers), max(numbers))) - set(numbers)
    assert rows(
        find_gaps(df, ["key"], "n"), "first", "last"
    ) == find_consecutive_ranges(missing)


@few_examples
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9)), min_size=1))
def test_merge_ranges_preserves_coverage(spark, ranges):
    spans = [(1, first, first + offset, 1) for first, offset in ranges]
    merged = rows(
        merge_ranges(
            table(spark, "key int, first int, last int, n int", *spans), ["key"], ["n"]
        )
    )
    covered = {
        number for _, first, last, _ in spans for number in range(first, last + 1)
    }
    assert [(first, last) for _, first, last, _ in merged] == find_consecutive_ranges(
        covered
    )
    assert sum(count for *_, count in merged) == len(ranges)


def test_hot_key_versions_are_merged_across_chunks(spark, nothing_is_small):
    rng = random.Random(1)
    series = {
        "constant": [None] * 200,
        "alternating": [1, 2] * 100,
        "mixed": rng.choices([1, 2, None], [12, 1, 1], k=400),
        "ordinary": [1, 1, None, 1],
    }
    writes = [
        (key, n // 3, n, value)
        for key, values in series.items()
        for n, value in enumerate(values)
    ]
    expected = []
    for key, values in series.items():
        runs = [
            list(run)
            for _, run in itertools.groupby(enumerate(values), lambda pair: pair[1])
        ]
        starts = [run[0][0] // 3 for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][1], *starts[n : n + 2], len(run))
            for n, run in enumerate(runs)
        ]
    df = table(
        spark, "key string, at int, id int, value int", *rng.sample(writes, len(writes))
    )
    versions_df = versions(df, ["key"], ["at", "id"], ["value"], rows_per_task=15)
    columns = ["key", "version_no", "value", "valid_from", "valid_to", "writes"]
    assert rows(versions_df, *columns) == sorted(expected)


def test_connected_components_handles_long_chains_cycles_and_hubs(spark):
    chain_nodes = random.Random(2).sample(range(300), 300)
    hub_edges = [(1500, leaf) for leaf in range(1000, 1400)]
    cycle_edges = [
        (2001, 2002),
        (2002, 2003),
        (2003, 2001),
        (2002, 2001),
        (3000, 3000),
        (3001, None),
    ]
    edges_df = table(
        spark,
        "a int, b int",
        *itertools.pairwise(chain_nodes),
        *hub_edges,
        *cycle_edges,
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1400), 1500], 1000
    )
    assert rows(connected_components(edges_df)) == sorted(
        (expected | {2002: 2001, 2003: 2001}).items()
    )


def test_bucketed_median_is_exact(spark, nothing_is_small):
    rng = random.Random(3)
    choices = [-1e9, -2.0, 0.0, 1.0, 1.00001, 1.00002, 300.0, 1e300]
    groups = {key: rng.choices(choices, k=rng.randint(1, 12)) for key in range(200)}
    df = table(
        spark,
        "key int, x double",
        *((k, x) for k, values in groups.items() for x in [*values, None]),
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(rows(exact_median(df, ["key"], "x"))) == expected


def test_similar_pairs_have_full_precision_and_high_recall_with_oversized_buckets(
    spark,
):
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((150, 120))
    noisy_vectors = base_vectors + 0.58 * rng.standard_normal(base_vectors.shape)
    matrix = np.vstack(
        [base_vectors, noisy_vectors, np.tile(rng.standard_normal(120), (30, 1))]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    expected = {(a, b) for a, b in zip(*np.nonzero(np.triu(cosines, 1) >= 0.85))}
    duplicate_pairs = set(itertools.combinations(range(300, 330), 2))

    df = table(
        spark,
        "id int, vector array<double>",
        *enumerate([*matrix.tolist(), [0.0] * 120]),
    )
    pairs = rows(find_similar_pairs(Vectors(df, 331, 120), "id", 0.85, tile_size=8))
    actual = {(a, b) for a, b, _ in pairs}

    assert len(actual) == len(pairs) and duplicate_pairs <= actual <= expected
    assert len(actual - duplicate_pairs) >= 0.95 * len(expected - duplicate_pairs) > 50
    assert all(cosine == pytest.approx(cosines[a, b]) for a, b, cosine in pairs)


def test_similarity_join_tiles_oversized_buckets_and_skips_singletons(
    spark, monkeypatch
):
    materialized = {}
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df, label: materialized.setdefault(label, materialize(df, label)),
    )
    matrix = np.random.default_rng(0).standard_normal((150, 60)).tolist()
    vectors_df = table(
        spark, "id int, vector array<double>", *enumerate(matrix + matrix[:50] * 2)
    )
    assert (
        find_similar_pairs(
            Vectors(vectors_df, 250, 60), "id", 0.85, tile_size=2
        ).count()
        == 150
    )
    bucket_sizes_df = materialized["bucket-members"].groupBy("bucket", "tiles").count()
    assert bucket_sizes_df.filter("tiles > 1").count() > 1_000
    assert bucket_sizes_df.filter("count < 2 OR count > 2 * tiles").isEmpty()
