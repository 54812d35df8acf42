"""Tests for pre-tokenization, token counts and BPE against reference tokenizer libraries."""

import random
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.llm import bpe
from cohortwise.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from cohortwise.llm.token_counts import (
    LengthTable,
    frequent_pretokens,
    with_token_counts,
)
from cohortwise.plans.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
TRICKY_TEXTS = st.lists(
    st.text("'stremvld S1é٣!😀 \n\t \x1c", max_size=14), min_size=1, max_size=4
)
PRE_TOKENIZER = PreTokenizer()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, 80) for _ in range(20)),
        prose(rng, 500) * 1000,
        "ab" * 20_000,
        "=" * 9001,
    ]
    return [*enumerate(texts), (20, texts[20]), (None, "no id")]


@deterministic_settings
@given(TRICKY_TEXTS)
def test_pretokens_equal_regex_matches(texts):
    pretokens, offsets = PRE_TOKENIZER.split(pa.array(["skipped", *texts])[1:])
    actual = [
        [pretoken.decode() for pretoken in pretokens[start:stop].to_pylist()]
        for start, stop in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_character_classes_match_reference_tokenizer(tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    expected = [
        stop - start
        for _, (start, stop) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        len(pretoken.decode())
        for pretoken in PRE_TOKENIZER.split(pa.array([text]))[0].to_pylist()
    ] == expected


def test_length_table_has_no_false_positives():
    known_keys = [str(number).encode() for number in range(3000)] + [
        b"a",
        b"a\0",
        b"x" * 15,
    ]
    lengths = np.arange(len(known_keys)) % 15 + 1
    unknown_keys = [b"a\0\0", b"x" * 16, b"x" * 271, b"3000"]
    assert LengthTable(pa.array(known_keys), lengths).lookup(
        pa.array(known_keys + unknown_keys)
    ).tolist() == [*lengths, 0, 0, 0, 0]


def test_frequent_pretokens_come_from_all_partitions(spark):
    texts = [f"the the the {number} common" for number in range(40)] + [" late" * 500]
    actual = frequent_pretokens(
        documents(spark, enumerate(texts), partitions=11), limit=4
    )
    assert set(actual.to_pylist()) == {b" late", b" the", b"the", b" common"}


@pytest.mark.parametrize("tiers", [{}, {"table_size": 3, "cache_size": 2}])
def test_token_counts_match_reference_tokenizer(
    spark, rows, tokenizer, vocabulary_file, tiers
):
    docs_df = with_conflicting_columns(documents(spark, rows))
    counts_df = with_token_counts(
        docs_df, vocabulary_file("byte_bpe_50k.json"), **tiers
    )

    def make_expected_row(doc_id, text):
        return (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
            "extra",
        )

    actual = collect_rows(counts_df.select("doc_id", "n_bytes", "n_tokens", "score"))
    assert_same_rows(
        actual, [make_expected_row(doc_id, text or "") for doc_id, text in rows]
    )


def test_rejects_normalizing_tokenizer(spark, vocabulary_file):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents(spark, []), vocabulary_file("word_bpe_49k.json"))


def test_tokenization_handles_empty_input_and_does_not_shuffle(
    spark, vocabulary_file, ranks
):
    docs_df = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    assert (
        with_token_counts(docs_df, vocabulary_file("byte_bpe_50k.json")).collect() == []
    )
    assert (
        bpe.with_decoded_bytes(bpe.with_token_ids(docs_df, ranks), ranks).collect()
        == []
    )

    docs_df = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_executed_plan(
        bpe.with_token_ids(
            with_token_counts(docs_df, vocabulary_file("byte_bpe_50k.json")), ranks
        )
    )
    assert (
        "Exchange" not in plan
        and plan.count("encode_texts") == plan.count("count_tokens") == 1
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, rows, ranks, encoding):
    encoded_df = bpe.with_token_ids(
        with_conflicting_columns(documents(spark, rows)), ranks
    )
    actual = collect_rows(
        bpe.with_decoded_bytes(encoded_df, ranks).select(
            "doc_id", "token_ids", "decoded"
        )
    )
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(actual, expected)


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, ranks):
    # Synthetic input with an invalid UTF-8 byte.
    docs_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.with_decoded_bytes(bpe.with_token_ids(docs_df, ranks), ranks)
        .select("decoded")
        .first()[0]
        == "a�b".encode()
    )


def test_encoding_with_multilingual_vocabulary_matches_tiktoken(vocabulary_file):
    ranks = bpe.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS[1:] + [
        prose(rng, 300, lang).replace(" ", separator)
        for lang in ("bb", "dd")
        for separator in ("", " ")
    ]
    assert bpe.TreeEncoder(ranks).encode_texts(
        pa.array(texts)
    ).to_pylist() == reference_encoding.encode_ordinary_batch(texts)


@deterministic_settings
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True),
    st.lists(st.text("ab", max_size=40), min_size=3),
)
def test_encoder_join_is_associative_and_matches_tiktoken_for_any_rank_order(
    tokens, segments
):
    vocabulary = [bytes([value]) for value in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token_bytes: rank for rank, token_bytes in enumerate(vocabulary)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder = bpe.TreeEncoder(ranks)

    # Append "." so tiktoken cannot match a whole segment to a token that is unreachable through merges.
    def encode_with_merges(text):
        return reference_encoding.encode_ordinary(text + ".")[:-1]

    def join(left, right):
        return encoder.join(pa.array([left, right], pa.list_(pa.int32())))[0].as_py()

    a, b, c = map(encode_with_merges, segments[:3])
    assert (
        join(join(a, b), c)
        == join(a, join(b, c))
        == encode_with_merges("".join(segments[:3]))
    )
    texts = [*segments, *tokens, segments[0][:3] * 70]
    assert encoder.encode_texts(pa.array(texts)).to_pylist() == list(
        map(reference_encoding.encode_ordinary, texts)
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    lead_byte_id = ranks[b"\xc3"]
    token_id_lists = [
        None,
        [],
        [ranks[b"a"], None],
        [-1],
        [len(ranks)],
        [lead_byte_id],
        [ranks[b"ab"]] * 5000,
    ]
    token_ids_df = create_local_dataframe(
        spark, enumerate(token_id_lists), {"row": "int", "token_ids": "array<bigint>"}
    )
    decoded = dict(
        collect_rows(
            bpe.with_decoded_bytes(token_ids_df, ranks).select("row", "decoded")
        )
    )
    assert decoded == dict(
        enumerate([None, b"", None, None, None, b"\xc3", b"ab" * 5000])
    )
