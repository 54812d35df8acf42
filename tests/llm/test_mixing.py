"""Tests for source mixing against hand-computed targets and the properties of pivotal rounding."""

import random
from collections import Counter, defaultdict

import pytest

from cohortwise.llm import mixing
from cohortwise.plans.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import documents, get_executed_plan, with_conflicting_columns


def make_weights_df(spark, weights_by_source):
    return create_local_dataframe(
        spark, weights_by_source.items(), {"source": "string", "weight": "double"}
    )


def make_sized_documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, n_words, source) rows."""
    return documents(
        spark,
        [(doc_id, "w " * n_words, None, source) for doc_id, n_words, source in rows],
        partitions,
    )


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "source10", "source2", "é", "￿", "😀", None]
    weights_df = mixing.cyclic_weights(
        make_sized_documents(spark, [(0, 1, source) for source in sources * 2]),
        (5, 2, 1),
    )
    assert dict(collect_rows(weights_df)) == dict(zip(sources, [5, 2, 1] * 3))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a 1000-word budget, 'a' is capped immediately and 'b' only after receiving its share of the excess.
    rows = [
        (1, 10, "a"),
        (2, 90, "b"),
        (3, 500, "c"),
        (4, 300, None),
        (5, 100, "unweighted"),
        (6, 0, "void"),
    ]
    docs_df = make_sized_documents(spark, rows)
    plan_df = mixing.plan_mix(
        docs_df,
        make_weights_df(
            spark, {"a": 5, "b": 2, "c": 1, None: 3, "void": 1, "absent": 9}
        ),
    )
    expected = [
        ("a", 30.0),
        ("b", 270.0),
        ("c", 175.0),
        (None, 525.0),
        ("unweighted", 0.0),
        ("void", 0.0),
    ]
    assert_same_rows(collect_rows(plan_df.select("source", "target")), expected)
    assert dict(collect_rows(plan_df.select("doc_id", "taken"))) == {
        1: 30,
        2: 270,
        3: 0,
        4: 600,
        5: 0,
        6: 0,
    }


def test_deep_rounding_tree_preserves_totals_without_size_bias_and_is_deterministic(
    spark,
):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([1, 7, 40]), "hot" if n % 4 else "rare") for n in range(9000)
    ]
    weights_df = make_weights_df(spark, {"hot": 1, "rare": 2})
    plan_df = mixing.plan_mix(make_sized_documents(spark, rows), weights_df)
    actual = plan_df.collect()

    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 20
        assert {row.copies for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        for size in (1, 7, 40):
            copies = [row.copies for row in source_rows if row.size == size]
            assert sum(copies) / len(copies) == pytest.approx(sampling_rate, abs=0.06)

    assert sorted(
        mixing.plan_mix(
            make_sized_documents(spark, rows[::-1], partitions=7), weights_df
        ).collect()
    ) == sorted(actual)
    assert "Python" not in get_executed_plan(
        plan_df
    ) and "Arrow" not in get_executed_plan(plan_df)


def test_unbiased_rounding_preserves_inclusion_probabilities_in_small_sources(spark):
    rows = [(n, size, f"source{n // 3}") for n, size in enumerate([2, 2, 4] * 1000)]
    docs_df = make_sized_documents(spark, rows)
    actual = mixing.plan_mix(
        docs_df, mixing.cyclic_weights(docs_df, [1]), budget=0.5, seed=1, unbiased=True
    ).collect()
    for position in range(3):
        assert sum(
            row.copies for row in actual if row.doc_id % 3 == position
        ) == pytest.approx(500, abs=60)


def test_mix_replicates_edge_case_rows_as_planned(spark):
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one word",
        "x " * 300_000,
        "a b",
        "a b",
        "c d e",
    ]
    rows = [
        (n if n < 5 else None, text, None, "long" if n == 4 else None)
        for n, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights_df = make_weights_df(spark, {"long": 1, None: 1})

    plan_df = mixing.plan_mix(docs_df, weights_df)
    mixed_df = mixing.mix(docs_df, weights_df)

    expected = [(0, 0)] * 3 + [(1, 3), (2, 3), (2, 3), (3, 3), (300_000, 1)]
    assert sorted(collect_rows(plan_df.select("size", "copies"))) == expected
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[1] for row in collect_rows(mixed_df)) == {
        texts[3]: 3,
        texts[4]: 1,
        "a b": 6,
        "c d e": 3,
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (5, 2, 1))).collect()
        == []
    )
