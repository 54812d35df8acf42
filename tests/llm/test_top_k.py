"""Tests for top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import top_k
from cohortwise.llm.top_k import top_inner_products
from cohortwise.llm.vectors import paired_products
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import embeddings, with_conflicting_columns


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        top_ids = sorted(
            (row for row in range(len(matrix)) if row != query_id),
            key=lambda row: (-scores[row], row),
        )[:k]
        yield from (
            (query_id, rank, row, scores[row].item())
            for rank, row in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize(
    ("kind", "block_values"), [("bigint", 2**20), ("bigint", 400), ("double", 24)]
)
def test_matches_brute_force_for_any_block_size(spark, kind, block_values):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(300, 8))
        * np.geomspace(4, 0.3, 8)
        * rng.lognormal(0, 1, (300, 1))
    )
    if kind == "bigint":
        matrix = matrix.round().astype(int)
        matrix[::3], matrix[14], matrix[28] = matrix[0], 0, -matrix[0]
    items_df = with_conflicting_columns(
        embeddings(spark, enumerate(matrix.tolist()), kind)
    )

    result_df = top_inner_products(
        items_df.filter("vec_id % 7 = 0"), items_df, 5, block_values=block_values
    )

    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", kind),
    ]
    assert_same_rows(
        collect_rows(result_df), brute_force_top_k(matrix, range(0, 300, 7), 5)
    )


def test_smallest_norms_rank_first_when_all_scores_are_negative(spark):
    items_df = embeddings(spark, [(n, [2**n]) for n in range(40)], "bigint")
    result_df = top_inner_products(
        embeddings(spark, [(0, [-1])], "bigint"),
        items_df,
        2,
        exclude_self=False,
        block_values=4,
    )
    assert_same_rows(collect_rows(result_df), [(0, 1, 0, -1), (0, 2, 1, -2)])


def test_low_norm_items_are_pruned_before_search_tasks(spark, monkeypatch):
    n_received = spark.sparkContext.accumulator(0)

    class CountingSearch(top_k._Search):
        def best(self, queries, items):
            n_received.add(len(items))
            return super().best(queries, items)

    monkeypatch.setattr(top_k, "_Search", CountingSearch)
    items_df = embeddings(spark, [(n, [2**n]) for n in range(40)], "bigint")

    result_df = top_inner_products(
        embeddings(spark, [(0, [1])], "bigint"), items_df, 2, block_values=4
    )

    assert_same_rows(collect_rows(result_df), [(0, 1, 39, 2**39), (0, 2, 38, 2**38)])
    assert n_received.value == 4


def test_handles_invalid_vectors_and_duplicate_ids(spark):
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    duplicate_rows = [(1, [3.0]), (1, [3.0]), (2, [1.0, 1.0]), (2, [0.0])]
    items_df = embeddings(
        spark, [(0, [1.0, 2.0]), (3, []), *duplicate_rows, *invalid_rows]
    )
    result_df = top_inner_products(
        items_df.filter("vec_id = 0 OR vec_id > 3"), items_df, 5
    )
    assert_same_rows(
        collect_rows(result_df), [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, 0.0)]
    )


def test_empty_tables_and_overflow(spark):
    empty_df = embeddings(spark, [], "bigint")
    overflow_df = embeddings(spark, [(1, [2**40])], "bigint")
    assert (
        top_inner_products(empty_df, overflow_df, 5).collect()
        == top_inner_products(overflow_df, empty_df, 5).collect()
        == []
    )
    with pytest.raises(OverflowError):
        top_inner_products(overflow_df, overflow_df, 5)


def test_bounds_prune_most_inner_products(monkeypatch):
    matrix = np.random.default_rng(2).normal(size=(5000, 32)) * np.geomspace(
        1, 0.02, 32
    )
    items = pa.table(
        {
            "id": range(5000),
            "vector": matrix.tolist(),
            "norm": np.linalg.norm(matrix, axis=1),
        }
    )
    queries = items[:50].append_column("to_beat", pa.repeat(-math.inf, 50))
    product_counts = []
    monkeypatch.setattr(
        top_k,
        "paired_products",
        lambda *args: product_counts.append(len(args[1])) or paired_products(*args),
    )

    result = top_k._Search(np.eye(32), head=8, k=5, exclude_self=True).best(
        queries, items
    )

    assert result["vec_id"].to_pylist() == [
        row[2] for row in brute_force_top_k(matrix, range(50), 5)
    ]
    assert sum(product_counts) < 0.05 * 50 * 5000
