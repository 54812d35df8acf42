"""Tests for language identification and the quality classifier on held-out texts and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import language, quality, ragged
from cohortwise.llm.network import TwoLayerNetwork, fit_temperature
from cohortwise.plans.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(1)
    boilerplate = prose(rng, 5, "aa")
    rows = [
        (0, f"{boilerplate}\n{prose(rng, 200, lang)}", lang)
        for lang in [*SYLLABLES, "aa", "aa"] * 10
    ]
    rows += [(None, text, "aa") for text in EDGE_CASE_TEXTS] + [
        (1, "unlabelled", None),
        (2, "1 2 3", "digits"),
    ]
    return language.fit_language_filters(
        with_conflicting_columns(documents(spark, rows))
    )


@pytest.fixture(scope="module")
def labelled_texts():
    rng = random.Random(2)
    return [
        (n, (prose if n % 4 else junk)(rng, rng.randint(20, 200)), int(n % 4 > 0))
        for n in range(500)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled_texts):
    edge_case_rows = [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id"),
        (1, labelled_texts[1][1]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in labelled_texts] + edge_case_rows)
    )
    labels = [(n, label) for n, _, label in labelled_texts[:300]] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
        (1000, 0),
    ]
    return quality.fit_quality_model(
        docs_df,
        with_conflicting_columns(create_local_dataframe(spark, labels, LABELS_SCHEMA)),
    )


def test_identifies_language_of_held_out_texts(spark, filters):
    rng = random.Random(3)
    rows = [(n, prose(rng, 8, lang), lang) for n, lang in enumerate([*SYLLABLES] * 50)]
    actual = collect_rows(
        language.with_language(documents(spark, rows), filters).select(
            "lang", "lang_pred", "score"
        )
    )
    assert (
        all(lang == predicted and 0.5 < score <= 1 for lang, predicted, score in actual)
        and len(actual) == 200
    )


def test_language_identification_handles_edge_cases(spark, filters):
    rng = random.Random(4)
    mixed_language_text = prose(rng, 500, "bb") * 100 + prose(rng, 500, "cc") * 600
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ́!"),
        (4, "ไทย"),
        (4, "ไทย"),
        (None, mixed_language_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    actual = collect_rows(
        language.with_language(docs_df, filters).selectExpr(
            "doc_id", "lang_pred", "score > 0"
        )
    )

    assert filters.languages[0] == "aa" and "digits" not in filters.languages
    assert_same_rows(
        actual,
        [
            *((n, "und", False) for n in (1, 2, 3)),
            *[(4, "aa", False)] * 2,
            (None, "cc", True),
        ],
    )
    assert collect_rows(
        language.filter_known_languages(docs_df, filters)
    ) == collect_rows(docs_df.filter("doc_id IS NULL"))


def test_filter_drops_unknown_language_in_known_script_but_keeps_short_and_mixed_texts(
    spark, filters
):
    rng = random.Random(7)
    # A synthetic language that shares half its syllables with one of the training languages.
    syllables = [*SYLLABLES["aa"][:6], "pu", "fi", "wa", "le", "bo", "yu"]
    unknown_texts = [
        " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
        for n in (80, 200, 2000) * 5
    ]
    known_texts = [prose(rng, n, lang) for lang in SYLLABLES for n in (2, 8, 500)]
    known_texts += [
        " ".join(prose(rng, 150, lang) for lang in SYLLABLES),
        f"{prose(rng, 4)} Zyxwv Qjpfx Vwbyq",
    ]
    docs_df = documents(
        spark, [(n, text, None) for n, text in enumerate(known_texts + unknown_texts)]
    )

    filtered_df = language.filter_known_languages(docs_df, filters)

    assert all(
        row["score"] > 0.2
        for row in filters.identify(pa.array(unknown_texts)).to_pylist()
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(len(known_texts))
    ]


def test_saturated_bloom_filter_false_positives_do_not_determine_language():
    hasher = language.NgramHasher([3])
    text = pa.array([prose(random.Random(5), 3000, "bb")])
    ((ngrams, _),) = hasher.ngrams(text)
    sparse_bits = np.zeros(2**20, bool)
    sparse_bits[
        np.concatenate(language._bloom_filter_slots(ngrams[ngrams % 5 < 2]))
    ] = True
    saturated_bits = np.random.default_rng(5).random(2**20) < 0.8
    packed_filters = [
        np.packbits(bits).tobytes() for bits in [saturated_bits] * 9 + [sparse_bits]
    ]

    (prediction,) = (
        language.LanguageFilters(hasher, [*"abcdefghi", "sparse"], packed_filters)
        .identify(text)
        .to_pylist()
    )

    assert prediction["lang_pred"] == "sparse" and prediction["score"] < 0.8**3


def test_language_is_undetermined_without_training_data(spark):
    filters = language.fit_language_filters(documents(spark, []))
    assert language.with_language(documents(spark, []), filters).collect() == []
    assert collect_rows(
        language.with_language(documents(spark, [(1, "words")]), filters)
    )[0][-2:] == ("und", 0.0)


def test_quality_model_is_accurate_and_calibrated_on_held_out_texts(
    spark, model, labelled_texts
):
    held_out_df = documents(spark, [row[:2] for row in labelled_texts[300:]])
    actual = sorted(
        collect_rows(
            quality.with_quality(held_out_df, model).select(
                "doc_id", "score", "predicted"
            )
        )
    )
    _, scores, predicted = np.array(actual).T
    labels = np.array([label for *_, label in labelled_texts[300:]])

    assert (predicted == labels).mean() >= 0.98 and (
        (scores - labels) ** 2
    ).mean() < 0.02
    assert (
        quality.filter_by_quality(held_out_df, model).count()
        == predicted.sum()
        == (scores >= 0.5).sum()
    )


def test_quality_scoring_handles_edge_cases(spark, model):
    rng = random.Random(6)
    clean_text = prose(rng, 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, clean_text),
        (50, clean_text),
        (None, clean_text + " SALE!! | $$" * 150_000),
    ]
    scored_df = quality.with_quality(
        with_conflicting_columns(documents(spark, rows)), model
    )

    actual = collect_rows(scored_df.select("doc_id", "score"))

    scores = dict(actual)
    assert len(actual) == len(rows) == len(set(actual)) + 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[None] < 0.5 < scores[50]


def test_word_vectors_sum_all_neighbours_regardless_of_partitioning(spark):
    texts = [prose(random.Random(n), 30) for n in range(12)] + ["", "alone"]
    index = quality.RandomIndex(512, 16, seed=0)
    contexts = np.zeros(index.shape, np.float32)
    for text in texts:
        words, _ = index.words(pa.array([text]))
        index.add(contexts, np.r_[words[1:], words[:-1]], np.r_[words[:-1], words[1:]])
    expected = quality.WordVectors(index, contexts).pool(pa.array(texts))

    for n_partitions in (1, 5):
        word_vectors = quality.fit_word_vectors(
            documents(spark, enumerate(texts), n_partitions), *index.shape
        )
        assert np.array_equal(word_vectors.pool(pa.array(texts)), expected)


@pytest.mark.parametrize(
    ("n_docs", "max_examples", "score"),
    [(0, 10, 0.5), (30, 100, 31 / 32), (30, 2, 3 / 4)],
)
def test_quality_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, n_docs, max_examples, score
):
    docs_df = documents(spark, [(n, f"text {n}") for n in range(n_docs)])
    model = quality.fit_quality_model(
        docs_df,
        create_local_dataframe(spark, [(n, 1) for n in range(n_docs)], LABELS_SCHEMA),
        max_examples,
    )
    assert quality.with_quality(docs_df, model).count() == n_docs
    assert model.rate_quality(pa.array(["", "any"])).to_pylist() == pytest.approx(
        [score] * 2
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(7).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = TwoLayerNetwork(points[:1000], labels[:1000], hidden=16, seed=0)
    assert (
        (network.probabilities(points[1000:]) >= 0.5) == labels[1000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(8)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_ngrams_are_not_dropped_or_duplicated_at_block_boundaries():
    lengths = [0, 2, 2**18 - 6, 9, 0, 2**19]
    hashes, offsets = ragged.hash_windows(
        np.arange(sum(lengths)) % 7, ragged.lengths_to_offsets(lengths), 5
    )
    assert (
        np.diff(offsets).tolist() == [0, 1, 2**18 - 10, 5, 0, 2**19 - 4]
        and len(set(hashes)) == 7 + 1
    )
