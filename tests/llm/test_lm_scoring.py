"""Tests for cross-entropy difference scoring against dictionary-based reference n-gram models."""

import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cohortwise.llm import ragged
from cohortwise.llm.lm_scoring import cross_entropy_difference
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns


def reference_scores(rows, target_ids, order, vocabulary_size, smoothing):
    word_lists = [(text or "").lower().split() for _, text in rows]
    word_counts = Counter(word for words in word_lists for word in words)
    min_count = (
        max(
            [*sorted(word_counts.values(), reverse=True), *[1] * (vocabulary_size + 1)][
                vocabulary_size
            ],
            1,
        )
        + 1
    )
    n_outcomes = sum(n >= min_count for n in word_counts.values()) + 2
    sequences = [
        (
            "START",
            *(word if word_counts[word] >= min_count else "UNKNOWN" for word in words),
            "END",
        )
        for words in word_lists
    ]
    ngram_counts = [
        Counter(
            t[i : i + n] for n in range(1, order + 1) for i in range(len(t) - n + 1)
        )
        for t in sequences
    ]
    for counts, tokens in zip(ngram_counts, sequences):
        counts[()] = len(tokens) - 1
    target_mask = [doc_id in target_ids for doc_id, _ in rows]
    target_counts = sum(
        (c for c, is_target in zip(ngram_counts, target_mask) if is_target), Counter()
    )
    background_counts = sum(ngram_counts, Counter())

    def compute_cross_entropy(tokens, counts):
        total_bits = 0
        for end in range(2, len(tokens) + 1):
            probability = (counts[tokens[end - 1 : end]] + 1) / (
                counts[()] + n_outcomes
            )
            for n in range(2, min(order, end) + 1):
                ngram = tokens[end - n : end]
                probability = (counts[ngram] + smoothing * probability) / (
                    counts[ngram[:-1]] + smoothing
                )
            total_bits -= math.log2(probability)
        return total_bits / (len(tokens) - 1)

    for (doc_id, _), tokens, counts, is_target in zip(
        rows, sequences, ngram_counts, target_mask
    ):
        losses = compute_cross_entropy(
            tokens, target_counts - counts if is_target else target_counts
        ), compute_cross_entropy(tokens, background_counts - counts)
        yield doc_id, is_target, len(tokens) - 1, *losses, losses[0] - losses[1]


@pytest.mark.parametrize(("order", "vocabulary_size"), [(1, 5000), (2, 5000), (4, 40)])
def test_scores_match_reference_across_chunks_and_shards(spark, order, vocabulary_size):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 80), lang) for lang in ("aa", "bb") * 20] + [
        None,
        "",
        " \n",
        "na " * 900,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    target_ids = {*range(0, 20, 2), 40, 999}
    targets_df = with_conflicting_columns(
        documents(spark, [(n,) for n in [*target_ids, 0, None]])
    )
    docs_df = with_conflicting_columns(documents(spark, rows))

    scored_df = cross_entropy_difference(
        docs_df,
        targets_df,
        order,
        vocabulary_size,
        3.0,
        chunk_bytes=1500,
        shard_ngrams=300,
    )

    assert_same_rows(
        collect_rows(scored_df),
        reference_scores(rows, target_ids, order, vocabulary_size, 3.0),
    )


@pytest.mark.parametrize("text", ["Na na ", " \n", "na\u3000"])
def test_trailing_whitespace_is_ignored_regardless_of_following_buffer_bytes(
    monkeypatch, text
):
    original_lower = pc.utf8_lower

    def lower_with_invalid_padding(texts):
        padded = pa.concat_arrays(
            [original_lower(texts).cast(pa.binary()), pa.array([b"\xff" * 4])]
        )
        return padded.view(pa.string())[:-1]

    monkeypatch.setattr(pc, "utf8_lower", lower_with_invalid_padding)

    hashes, offsets = ragged.hash_words(pa.array(["ka", text]))

    words = ["ka", *text.lower().split()]
    assert hashes.tolist() == ragged.hash_strings(
        pa.array(words)
    ).tolist() and offsets.tolist() == [0, 1, len(words)]


def test_default_vocabulary_includes_all_repeated_words(spark):
    words = [f"w{n}" for n in range(70_000)]
    words += [
        *random.Random(3).sample(words, len(words)),
        *words[:20_000],
        *(f"once{n}" for n in range(500)),
    ]
    rows = [
        *enumerate(
            " ".join(words[start : start + 20_000])
            for start in range(0, len(words), 20_000)
        ),
        (20, None),
    ]
    docs_df = documents(spark, rows)

    scored_df = cross_entropy_difference(
        docs_df, docs_df.filter("doc_id < 2"), chunk_bytes=2**17, shard_ngrams=2**16
    )

    assert_same_rows(
        collect_rows(scored_df), reference_scores(rows, {0, 1}, 2, len(words), 500.0)
    )


def test_held_out_in_domain_texts_score_lower_and_long_text_is_not_truncated(spark):
    rng = random.Random(2)
    texts = [prose(rng, 300, lang) for lang in ("aa", "bb") * 100]
    texts.append(" ".join([texts[0], *[prose(rng, 1000, "cc")] * 900]))
    docs_df = documents(spark, enumerate(texts))

    actual = (
        cross_entropy_difference(
            docs_df, docs_df.filter("doc_id < 100 AND doc_id % 2 = 0")
        )
        .orderBy("doc_id")
        .collect()
    )

    assert max(row.score for row in actual[100:200:2]) < min(
        row.score for row in actual[101:200:2] + actual[200:]
    )
    assert actual[200].n_tokens == 900_301


def test_handles_empty_targets_and_documents(spark):
    empty_df = documents(spark, [])
    assert cross_entropy_difference(empty_df, empty_df).collect() == []
    assert (
        cross_entropy_difference(documents(spark, [(1, "a a b b c")]), empty_df)
        .first()
        .target_bits
        == 2
    )
