"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens. Tier one is a broadcast hash table of token counts for the
corpus's frequent pre-tokens. Tier two is a per-worker LRU cache that falls back to the tokenizer. Neither texts nor
pre-token occurrences are shuffled: to find the frequent pre-tokens, each task emits one summary of bounded size.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortwise.llm import ragged, workers
from cohortwise.llm.pretokens import PreTokenizer

_KEY_BYTES = 15
# Longer pre-tokens bypass the cache, so its entry limit also bounds its memory use.
_MAX_CACHED_LENGTH = 64
_SUMMARIES_PER_MERGE = 8
_SUMMARY_SCHEMA = "node int, pieces array<binary>, counts array<bigint>"
# Use larger slices than the default, because each distinct pre-token is looked up only once per slice.
_SLICE_BYTES = 2 * workers.SLICE_BYTES
# Byte-level vocabularies map unprintable bytes to consecutive code points starting at U+0100.
_UNPRINTABLE = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 2**17,
    cache_size: int = 2**18,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, matching the ``tokenizers`` library's counts.

    ``tokenizer_path`` is the local ``.json`` file of a byte-level BPE tokenizer. No tokens are added, and no padding
    or truncation is applied. A special token inside a text counts as one token. ``table_size`` and ``cache_size``
    limit the entries in the two tiers; they affect performance but never the counts.

    Null and empty texts count as 0. All rows are preserved, including duplicates and null ids. Existing columns
    with the same names as the outputs are overwritten.
    """
    counter = TokenCounter(Path(tokenizer_path).read_text(encoding="utf-8"), cache_size)
    counter.preload(frequent_pretokens(docs, table_size))
    text = workers.sanitized_text()
    n_tokens = workers.apply_model(
        docs.sparkSession, counter.count_tokens, text, "bigint", _SLICE_BYTES
    )
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("bigint"), "n_tokens": n_tokens}
    )


def frequent_pretokens(docs: DataFrame, limit: int) -> pa.Array:
    """Approximate the ``limit`` most frequent short pre-tokens by tree-aggregating per-partition summaries."""
    pretokenizer = workers.share(docs.sparkSession, PreTokenizer())

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_counts = []
        for batch in batches:
            pieces, counts = (
                pretokenizer.value.split(batch["text"])[0].value_counts().flatten()
            )
            batch_counts = pa.table({"pieces": pieces, "counts": counts})
            short_counts = batch_counts.filter(
                pc.less_equal(pc.binary_length(pieces), _KEY_BYTES)
            )
            node = batch["node"][0]
            top_counts = [
                _top_k_by_count(pa.concat_tables([*top_counts, short_counts]), limit)
            ]
        for summary in top_counts:
            yield from _summary_to_row(node, summary).to_batches()

    def merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        entries = pa.table(
            {name: pc.list_flatten(rows[name]) for name in ("pieces", "counts")}
        )
        return _summary_to_row(key[0], _top_k_by_count(entries, limit))

    partition_id = F.spark_partition_id().alias("node")
    summaries = workers.map_text_partitions(
        docs, summarize_partition, _SUMMARY_SCHEMA, partition_id, budget=_SLICE_BYTES
    )
    n_nodes = summaries.rdd.getNumPartitions()
    while n_nodes > 1:
        n_nodes = math.ceil(n_nodes / _SUMMARIES_PER_MERGE)
        summaries = (
            summaries.withColumn("node", F.col("node") % n_nodes)
            .groupBy("node")
            .applyInArrow(merge, _SUMMARY_SCHEMA)
        )
    return pc.list_flatten(
        summaries.select("pieces").toArrow()["pieces"].combine_chunks()
    )


def _top_k_by_count(entries: pa.Table, limit: int) -> pa.Table:
    totals = entries.group_by("pieces", use_threads=False).aggregate(
        [("counts", "sum")]
    )
    order = np.argsort(-totals["counts_sum"].to_numpy(), kind="stable")
    return totals.rename_columns({"counts_sum": "counts"}).take(order[:limit])


def _summary_to_row(node: pa.Scalar, summary: pa.Table) -> pa.Table:
    offsets = np.array([0, len(summary)])
    lists = {
        name: ragged.to_lists(summary[name].combine_chunks(), offsets)
        for name in summary.column_names
    }
    return pa.table({"node": pa.repeat(node, 1), **lists})


class LengthTable:
    """Open-addressing hash table mapping short pre-tokens to their token counts, using 17 bytes per slot.

    Each key is the pre-token itself, packed into two 64-bit words, so lookups have no false positives.
    """

    def __init__(self, pieces: pa.Array, lengths: np.ndarray):
        self._keys = np.zeros((2 * len(pieces) + 1, 2), np.uint64)
        self._lengths = np.zeros(len(self._keys), np.uint8)
        keys, pending = self._pack(pieces)
        slots = self._home(keys[pending])
        while len(pending):
            first_per_slot = np.unique(slots, return_index=True)[1]
            inserts = first_per_slot[self._lengths[slots[first_per_slot]] == 0]
            self._keys[slots[inserts]], self._lengths[slots[inserts]] = (
                keys[pending[inserts]],
                lengths[pending[inserts]],
            )
            pending = np.delete(pending, inserts)
            slots = (np.delete(slots, inserts) + 1) % len(self._keys)

    def lookup(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        lengths = np.zeros(len(pieces), np.int64)
        keys, pending = self._pack(pieces)
        slots = self._home(keys[pending])
        while len(pending):
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            is_collision = ~is_hit & (self._lengths[slots] > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._keys)
        return lengths

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ragged.mix64(keys[:, 0] * ragged.GOLDEN_GAMMA + keys[:, 1]) % len(
            self._keys
        )

    @staticmethod
    def _pack(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return fixed-width keys (bytes, zero padding, size) and the indices of the pre-tokens that fit in a key."""
        data, offsets = ragged.from_binary(pieces)
        sizes = np.diff(offsets)
        width = _KEY_BYTES + 1
        keys = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, width)), width
        )[offsets[:-1]]
        keys *= np.arange(width) < sizes[:, None]
        keys[:, -1] = np.minimum(sizes, width)
        return keys.view(np.uint64), np.flatnonzero(sizes <= _KEY_BYTES)


class TokenCounter:
    """Token counter backed by a broadcast lookup table and a cache populated on each worker."""

    def __init__(self, tokenizer_json: str, cache_size: int):
        self._definition = tokenizer_json
        self._cache_size = cache_size
        self._special_pattern = _special_pattern(json.loads(tokenizer_json))
        self._splitter = PreTokenizer()
        self._table = LengthTable(pa.array([], pa.binary()), np.zeros(0))

    def preload(self, pieces: pa.Array) -> None:
        """Build the first-tier lookup table from the given pre-tokens."""
        self._table = LengthTable(pieces, _compute_lengths(self._encoder(), pieces))

    def count_tokens(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if not self._special_pattern:
            return pa.array(self._count_plain(texts))
        spans = pc.split_pattern_regex(texts, self._special_pattern)
        offsets = spans.offsets.to_numpy()
        return pa.array(
            ragged.segment_sums(self._count_plain(spans.flatten()), offsets)
            + np.diff(offsets)
            - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        pieces, offsets = self._splitter.split(texts)
        encoded = pieces.dictionary_encode()
        lengths = self._table.lookup(encoded.dictionary)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = _compute_lengths(
            self._cached_encoder, encoded.dictionary.take(misses)
        )
        return ragged.segment_sums(lengths[encoded.indices.to_numpy()], offsets)

    def _encoder(self) -> Callable[[bytes], int]:
        model = Tokenizer.from_str(self._definition).model
        return lambda piece: len(
            model.tokenize(piece.decode("latin-1").translate(_BYTE_TO_UNICODE))
        )

    @cached_property
    def _cached_encoder(self) -> Callable[[bytes], int]:
        count_fn = self._encoder()
        cached_count_fn = lru_cache(self._cache_size)(count_fn)
        return lambda piece: (
            cached_count_fn(piece)
            if len(piece) <= _MAX_CACHED_LENGTH
            else count_fn(piece)
        )


def _compute_lengths(count_fn: Callable[[bytes], int], pieces: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(count_fn, pieces.to_numpy(zero_copy_only=False)), np.int64, len(pieces)
    )


def _special_pattern(config: dict) -> str:
    """Build a regex matching the tokenizer's special tokens. Raise ``ValueError`` for unsupported splitting rules."""
    pretokenizer_config = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_supported = (
        pretokenizer_config.get("type") == "ByteLevel"
        and pretokenizer_config.get("use_regex", True)
        and not pretokenizer_config.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(
            "Token counts need a byte-level BPE tokenizer that neither normalises nor pads its input"
        )
    return "|".join(
        map(
            re.escape,
            sorted((token["content"] for token in added_tokens), key=len, reverse=True),
        )
    )
