"""Tests for text and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import jaccard, linking
from cohortwise.llm.embedding_dedup import (
    collision_probability,
    find_embedding_duplicates,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    compute_degrees_and_components,
    documents,
    embeddings,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "class_id", "n_links", "kept")


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_text_clusters_match_brute_force_with_hot_group_spanning_blocks(spark):
    rng = random.Random(1)
    hot_text = prose(rng, 120)
    shared_passage = prose(rng, 60)
    originals = [prose(rng, rng.randint(30, 200)) for _ in range(40)]
    texts = [
        apply_random_edits(rng, hot_text, rng.randint(1, 3)) for _ in range(120)
    ] + [hot_text] * 60
    texts += [
        apply_random_edits(rng, text, n_edits)
        for text in originals
        for n_edits in (0, 1, 4)
    ]
    texts += [f"{shared_passage} {prose(rng, 25)}" for _ in range(40)]
    texts += [numbered_words("chain", 8 * step, 8 * step + 100) for step in range(20)]
    rng.shuffle(texts)
    shingle_sets = list(enumerate(map(shingles, texts)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    degrees, components = compute_degrees_and_components(len(texts), edges)
    docs_df = documents(spark, enumerate(texts))

    clustered_df = jaccard.cluster_near_duplicates(
        docs_df, recall=1 - 1e-6, trees=32, block_shingles=2**14
    )

    expected = [
        (n, min(components[n]), degrees[n], n == min(components[n]))
        for n in range(len(texts))
    ]
    assert_same_rows(collect_rows(clustered_df.select(*RESULT_COLUMNS)), expected)


def test_hot_group_does_not_mask_isolated_pairs_at_threshold(spark):
    forest = jaccard.LSHForest(
        threshold=0.8, words=5, trees=32, recall=0.999995, seed=0
    )
    paired_texts = [
        numbered_words(f"t{pair}w", 0, length)
        for pair in range(3000)
        for length in (54, 44)
    ]
    paths = (
        forest.sign(pa.array(paired_texts))
        .field("paths")
        .flatten()
        .to_numpy()
        .reshape(-1, 2, 32)
    )
    without_common_path = np.flatnonzero((paths[:, 0] != paths[:, 1]).all(axis=1))
    isolated_texts = [
        paired_texts[2 * pair + side] for pair in without_common_path for side in (0, 1)
    ]
    hot_texts = [f"{numbered_words('hot', 0, 150)} end{n}" for n in range(420)]

    clustered_df = jaccard.cluster_near_duplicates(
        documents(spark, enumerate(hot_texts + isolated_texts))
    )

    expected = [(n, 0, 419, n == 0) for n in range(420)]
    expected += [
        (n, n - n % 2, 1, n % 2 == 0) for n in range(420, 420 + len(isolated_texts))
    ]
    assert isolated_texts
    assert_same_rows(collect_rows(clustered_df.select(*RESULT_COLUMNS)), expected)


def test_deduplicating_large_cluster_uses_few_cell_assignments_per_document(
    spark, monkeypatch
):
    assignment_counts = []
    original_map_cells = linking.map_cells

    def map_cells_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_map_cells(assignments_df, *args)

    monkeypatch.setattr(linking, "map_cells", map_cells_spy)
    near_duplicates = [f"{numbered_words('hot', 0, 150)} end{n}" for n in range(200)]
    below_threshold = [
        f"{numbered_words('hot', 0, 130)} {numbered_words(f'own{n}w', 0, 21)}"
        for n in range(100)
    ]

    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, enumerate(near_duplicates + below_threshold)),
        block_shingles=2**14,
    )

    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [(n,) for n in (0, *range(200, 300))],
    )
    assert sum(assignment_counts) < 3 * 300


def test_deduplication_finds_all_matches_for_texts_not_linked_to_a_hub(spark):
    rng = random.Random(2)
    hot_text = prose(rng, 120)
    texts = [apply_random_edits(rng, hot_text, rng.randint(1, 5)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:60]]
    texts += [numbered_words("chain", step, step + 100) for step in range(80)]
    rng.shuffle(texts)
    shingle_sets = list(enumerate(map(shingles, texts)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    _, components = compute_degrees_and_components(len(texts), edges)

    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=2**14
    )

    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [(n,) for n in range(len(texts)) if n == min(components[n])],
    )


def test_text_deduplication_handles_edge_cases_and_threshold_boundary(spark):
    long_text = numbered_words("long", 0, 200_000)
    shared_passage = numbered_words("shared", 0, 500)
    cases = [
        ((1, None), (1, 0, True)),
        ((2, ""), (2, 0, True)),
        ((3, " \n"), (3, 0, True)),
        ((4, "Two words"), (4, 3, True)),
        ((4, "Two words"), (4, 3, True)),
        ((5, " two\tWORDS "), (4, 3, False)),
        ((None, "two words"), (4, 3, False)),
        ((6, "two words more"), (6, 0, True)),
        ((None, "without an id"), (None, 0, True)),
        # A Jaccard similarity of 40/50 meets the threshold; 39/49 does not.
        ((7, numbered_words("at", 0, 54)), (7, 1, True)),
        ((8, numbered_words("at", 0, 44)), (7, 1, False)),
        ((9, numbered_words("below", 0, 53)), (9, 0, True)),
        ((10, numbered_words("below", 0, 43)), (10, 0, True)),
        ((11, long_text), (11, 1, True)),
        ((12, f"{shared_passage} {long_text}"), (11, 1, False)),
        ((13, f"{shared_passage} {numbered_words('other', 0, 500)}"), (13, 0, True)),
    ]
    docs_df = with_conflicting_columns(documents(spark, [row for row, _ in cases]))

    clustered_df = jaccard.cluster_near_duplicates(docs_df)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)

    assert_same_rows(
        collect_rows(clustered_df.select(*RESULT_COLUMNS)),
        [(row[0], *expected) for row, expected in cases],
    )
    assert deduplicated_df.columns == docs_df.columns and re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(deduplicated_df)
    )
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text")),
        {row for row, expected in cases if expected[-1]},
    )


def test_prefix_depth_is_reduced_only_as_needed_for_target_recall():
    forest = jaccard.LSHForest(threshold=0.8, words=5, trees=24, recall=0.999, seed=0)
    signature_length = 24 * jaccard.DEPTH
    assert (
        forest.sufficient_depth({signature_length - 2: 10_000}, jaccard.DEPTH)
        == jaccard.DEPTH
    )
    assert (
        forest.sufficient_depth(
            {signature_length - 2: 10_000, 154: 2000}, jaccard.DEPTH
        )
        == 7
    )
    assert (
        forest.sufficient_depth({154: 2000}, jaccard.DEPTH)
        == forest.sufficient_depth({}, jaccard.DEPTH)
        == 6
    )
    with pytest.raises(ValueError, match="cannot reach"):
        jaccard.LSHForest(threshold=0.1, words=5, trees=4, recall=0.99, seed=0)


def test_signature_agreement_estimates_jaccard_similarity():
    forest = jaccard.LSHForest(threshold=0.8, words=5, trees=24, recall=0.999, seed=0)
    texts = [
        numbered_words(f"t{pair}w", 0, length)
        for pair in range(500)
        for length in (54, 44)
    ]
    paths = (
        forest.sign(pa.array(texts))
        .field("paths")
        .flatten()
        .to_numpy()
        .reshape(500, 2, 24)
    )
    signatures = paths.view(np.uint8)
    agreement_rates = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)

    assert agreement_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement_rates.std() == pytest.approx(math.sqrt(0.8 * 0.2 / 192), rel=0.15)
    assert (paths[:, 0] == paths[:, 1]).mean() == pytest.approx(0.8**8, rel=0.1)


def test_hot_bucket_yields_each_candidate_pair_once_with_bounded_cell_size(spark):
    bucket_expr = "if(id < 300, 0L, id DIV 2) AS bucket"
    members_df = spark.range(303).selectExpr(
        "0 AS table", bucket_expr, "id AS node", "1 AS weight"
    )
    (assignments,) = (
        linking.seats(members_df, 20)
        .orderBy(*linking.CELL_KEY, "block")
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    nodes = assignments["node"].to_numpy()

    pairs = [
        sorted(pair)
        for left, right in linking.iter_candidate_pairs(assignments)
        for pair in zip(nodes[left], nodes[right])
    ]

    assert sorted(map(tuple, pairs)) == [*combinations(range(300), 2), (300, 301)]
    assert (
        max(
            Counter(
                zip(assignments["low"].to_pylist(), assignments["high"].to_pylist())
            ).values()
        )
        < 70
    )


def test_candidate_pairs_are_skipped_only_when_both_members_are_settled(spark):
    members_df = spark.range(120).selectExpr(
        "0 AS table", "0L AS bucket", "id AS node", "1 AS weight"
    )
    assignments_df = linking.seats(
        members_df.selectExpr("*", "node >= 30 AS is_settled"), 20
    )
    (assignments,) = (
        assignments_df.orderBy(*linking.CELL_KEY, "block")
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    nodes = assignments["node"].to_numpy()

    pairs = [
        sorted(pair)
        for left, right in linking.iter_candidate_pairs(assignments)
        for pair in zip(nodes[left], nodes[right])
    ]

    assert sorted(map(tuple, pairs)) == [
        (a, b) for a, b in combinations(range(120), 2) if a < 30
    ]


def test_embedding_components_match_brute_force_with_hot_group_spanning_blocks(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(60, 24))
    matrix = centroids[
        np.r_[np.zeros(130, int), rng.integers(60, size=200)]
    ] + rng.normal(0, 0.25, (330, 24))
    matrix = np.vstack([matrix * rng.lognormal(0, 2, (330, 1)), [matrix[0]] * 70])
    labels = rng.choice(2, 400, p=[0.8, 0.2])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    degrees, components = compute_degrees_and_components(
        400,
        np.argwhere(
            np.triu(
                (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None]), 1
            )
        ),
    )
    embeddings_df = with_conflicting_columns(
        embeddings(spark, zip(range(400), matrix.tolist(), labels.tolist()))
    )

    clustered_df = find_embedding_duplicates(
        embeddings_df, 0.93, recall=1 - 1e-7, block_rows=16
    )

    assert_same_rows(
        collect_rows(clustered_df),
        [
            (n, degrees[n], min(components[n]), n == min(components[n]))
            for n in range(400)
        ],
    )


def test_embedding_recall_is_high_at_threshold_with_no_matches_below(spark):
    rows = []
    for pair, basis in enumerate(
        np.linalg.qr(np.random.default_rng(3).normal(size=(1000, 64, 2)))[0]
    ):
        cosine = 0.93 + (1e-9 if pair < 500 else -1e-9)
        rotated = basis @ [cosine, math.sqrt(1 - cosine**2)]
        rows += [
            (2 * pair, basis[:, 0].tolist(), 0),
            (2 * pair + 1, rotated.tolist(), 0),
        ]

    n_links = dict(
        collect_rows(
            find_embedding_duplicates(embeddings(spark, rows), 0.93).select(
                "vec_id", "n_links"
            )
        )
    )

    assert sum(n_links[n] for n in range(1000)) >= 970 and not any(
        n_links[n] for n in range(1000, 2000)
    )


def test_embedding_deduplication_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    unmatched_rows += [(30, [1.0], None), (31, [1.0], None), (32, [1.0], 1)]
    duplicate_rows = [
        (2, [1.0, 0.0], 0),
        (2, [1.0, 0.0], 0),
        (3, [1e300], 0),
        (4, [1e-300, 1e-302], 0),
        (None, [2.0, 0.0], 0),
    ]

    clustered_df = find_embedding_duplicates(
        embeddings(spark, unmatched_rows + duplicate_rows), 0.93
    )

    expected = [(n, 0, n, True) for n, *_ in unmatched_rows] + [
        (n, 4, 2, n == 2) for n, *_ in duplicate_rows
    ]
    assert_same_rows(collect_rows(clustered_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, []), 0.93).collect() == []
    assert jaccard.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_collision_probability_matches_simulation():
    rng = np.random.default_rng(4)
    in_same_bucket = (rng.uniform(0, 2, 10**6) + rng.normal(0, 0.7, 10**6)) // 2 == 0
    assert collision_probability(0.7, 2) == pytest.approx(
        in_same_bucket.mean(), abs=0.002
    )
