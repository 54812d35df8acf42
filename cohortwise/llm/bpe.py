"""Byte-level BPE as a tree reduction over a monoid.

The elements are valid BPE token sequences, and the product of two is the encoding of their concatenated bytes.
A pre-token is encoded by recursively encoding its halves and combining them, which only affects tokens near the
boundary. This relies on one invariant: a sequence is a valid encoding if and only if every adjacent token pair is
the encoding of its own bytes. Once re-encoding a window leaves its first and last tokens unchanged, every adjacent
pair comes from a valid encoding, so nothing outside the window can change.

Tokens never cross pre-token boundaries, so at those boundaries the product is plain concatenation.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm import ragged, workers
from cohortwise.llm.pretokens import PreTokenizer

_CHILDREN_PER_NODE = 64
# Maximum window size in bytes for vectorized merging, which applies one merge per window per iteration.
# Longer windows would need too many iterations.
_SHORT_WINDOW = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def with_token_ids(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text``, matching ``tiktoken`` with ``pretokens.SPLIT_PATTERN``.

    Special tokens are treated as ordinary text. No shuffle is required.

    Null or empty text yields an empty array. Ties in merge rank are broken left to right. All rows are preserved,
    including duplicates and rows with null ids. An existing ``token_ids`` column is replaced.
    """
    ids = workers.apply_model(
        docs.sparkSession,
        TreeEncoder(ranks).encode_texts,
        workers.sanitized_text(),
        "array<int>",
    )
    return docs.withColumn("token_ids", ids)


def with_decoded_bytes(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` to bytes, which may not be valid UTF-8.

    An empty array yields empty bytes. A null array, or one with a null or unknown id, yields null. All rows are
    preserved, and an existing ``decoded`` column is replaced.
    """
    decoded = workers.apply_model(
        df.sparkSession, TreeDecoder(ranks).decode_ids, F.col("token_ids"), "binary"
    )
    return df.withColumn("decoded", decoded)


def with_round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_bytes` in one Python worker per task instead of two."""
    schema = "token_ids array<int>, decoded binary"
    result = workers.apply_model(
        docs.sparkSession,
        _RoundTrip(ranks).encode_and_decode,
        workers.sanitized_text(),
        schema,
    )
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _spellings(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    """Build a lookup array of token bytes indexed by id, with null for unused ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


def _interleave(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack(columns).ravel()


class TreeEncoder:
    """Encodes a batch one tree level at a time, computing duplicate subtrees and windows only once."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._spellings = _spellings(ranks)
        self._byte_ranks = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._splitter = PreTokenizer()
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array(list(pair_ranks.values()), np.int64)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokens, offsets = self._splitter.split(texts)
        dict_encoded = pretokens.dictionary_encode()
        # As in tiktoken, a pre-token in the vocabulary maps directly to its id, even if no merges produce it.
        vocab_ids = pc.index_in(dict_encoded.dictionary, self._spellings)
        single_tokens = ragged.to_lists(vocab_ids, np.arange(len(vocab_ids) + 1))
        encodings = pc.if_else(
            vocab_ids.is_valid(), single_tokens, self._reduce(dict_encoded.dictionary)
        )
        ids, pretoken_offsets = ragged.from_lists(encodings.take(dict_encoded.indices))
        return ragged.to_lists(ids, pretoken_offsets[offsets])

    def join(self, encodings: pa.ListArray) -> pa.ListArray:
        """Combine consecutive pairs of encodings by re-encoding a window around each boundary.

        Each side of the window doubles until its outermost token is unchanged or it reaches the end of the input.
        """
        ids, offsets = ragged.from_lists(encodings)
        data, byte_offsets = ragged.from_binary(self._spellings.take(ids))
        starts = offsets[:-1:2]
        boundaries = offsets[1::2]
        ends = offsets[2::2]
        has_boundary = (starts < boundaries) & (boundaries < ends)
        lows = boundaries - has_boundary
        highs = boundaries + has_boundary
        pending = np.flatnonzero(has_boundary)

        # Each result has three segments: prefix, window and suffix. Re-encoded windows are appended after all
        # the original segments, and the middle segment's index is updated to point to the replacement.
        segment_indices = np.arange(3 * len(boundaries))
        attempts = []
        while len(pending):
            windows = ragged.to_binary(
                data, byte_offsets[_interleave(lows[pending], highs[pending])]
            )[::2]
            segment_indices[3 * pending + 1] = (
                len(segment_indices) + sum(map(len, attempts)) + np.arange(len(pending))
            )
            attempts.append(self._merge(windows))

            new_ids, bounds = ragged.from_lists(attempts[-1])
            expand_left = pending[
                (new_ids[bounds[:-1]] != ids[lows[pending]]) & (lows > starts)[pending]
            ]
            expand_right = pending[
                (new_ids[bounds[1:] - 1] != ids[highs[pending] - 1])
                & (highs < ends)[pending]
            ]
            lows[expand_left] = np.maximum(2 * lows - boundaries, starts)[expand_left]
            highs[expand_right] = np.minimum(2 * highs - boundaries, ends)[expand_right]
            pending = np.union1d(expand_left, expand_right)

        segments = ragged.to_lists(
            ids, np.append(_interleave(starts, lows, highs), len(ids))
        )
        joined, bounds = ragged.from_lists(
            pa.concat_arrays([segments, *attempts]).take(segment_indices)
        )
        return ragged.to_lists(joined, bounds[::3])

    def _reduce(self, chunks: pa.Array) -> pa.ListArray:
        data, offsets = ragged.from_binary(chunks)
        if np.diff(offsets).max(initial=0) <= 1:
            return ragged.to_lists(self._byte_ranks[data], offsets)
        split_offsets = np.append(
            _interleave(offsets[:-1], (offsets[:-1] + offsets[1:]) // 2), len(data)
        )
        halves = ragged.to_binary(data, split_offsets).dictionary_encode()
        return self.join(self._reduce(halves.dictionary).take(halves.indices))

    def _merge(self, windows: pa.Array) -> pa.ListArray:
        """Apply standard BPE to each window, merging the lowest-ranked pair first and breaking ties left to right."""
        dict_encoded = windows.dictionary_encode()
        is_long = pc.binary_length(dict_encoded.dictionary).to_numpy() > _SHORT_WINDOW
        short_ids = self._merge_side_by_side(dict_encoded.dictionary.filter(~is_long))
        long_ids = pa.array(
            map(
                self._merge_by_heap, dict_encoded.dictionary.filter(is_long).to_pylist()
            ),
            short_ids.type,
        )
        positions = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays([short_ids, long_ids]).take(
            positions[dict_encoded.indices.to_numpy()]
        )

    def _merge_side_by_side(self, windows: pa.Array) -> pa.ListArray:
        data, offsets = ragged.from_binary(windows)
        ids = self._byte_ranks[data]
        window_ids = ragged.segment_ids(offsets)
        keep_mask = np.ones(len(data), bool)
        active = np.arange(len(data))
        while len(active):
            tokens = ids[active].astype(np.int64)
            active_window_ids = window_ids[active]
            pair_indices = self._pairs.get_indexer(tokens[:-1] << 32 | tokens[1:])
            candidates = np.flatnonzero(
                (pair_indices >= 0) & (active_window_ids[:-1] == active_window_ids[1:])
            )
            group_starts = np.flatnonzero(
                np.diff(active_window_ids[candidates], prepend=-1)
            )
            best = np.minimum.reduceat(
                self._pair_ranks[pair_indices[candidates]] << 32 | candidates,
                group_starts,
            )
            positions = best & (2**32 - 1)
            ids[active[positions]], keep_mask[active[positions + 1]] = best >> 32, False

            has_merged = np.zeros(len(windows), bool)
            has_merged[active_window_ids[positions]] = True
            active = active[keep_mask[active] & has_merged[active_window_ids]]
        return ragged.to_lists(
            ids[keep_mask],
            ragged.lengths_to_offsets(ragged.segment_sums(keep_mask, offsets)),
        )

    def _merge_by_heap(self, data: bytes) -> list[int]:
        get_rank, size = self._ranks.get, len(data)
        # ends[i] is the end offset of the token starting at byte i, or 0 once it is merged into its predecessor.
        # starts[i] is the start offset of the token ending at byte i.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        candidates = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(candidates)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            boundary = ends[start]
            if not boundary or ends[boundary] != end:
                continue
            ends[start], ends[boundary], starts[end] = end, 0, start
            if start > 0 and (rank := get_rank(data[starts[start] : end])) is not None:
                heapq.heappush(candidates, (rank, starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(candidates, (rank, start, ends[end]))
        return [
            get_rank(data[start:end]) for start, end in enumerate(ends[:size]) if end
        ]


class TreeDecoder:
    """Decodes a batch by looking up token bytes and concatenating adjacent nodes one tree level at a time."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._spellings = _spellings(ranks)

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        nodes = self._spellings.take(pc.if_else(in_range, ids, None))
        offsets = ragged.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        while (np.diff(offsets) != 1).any():
            parents = ragged.lengths_to_offsets(
                np.maximum(-(-np.diff(offsets) // _CHILDREN_PER_NODE), 1)
            )
            first_children = (
                offsets[ragged.segment_ids(parents)]
                + ragged.segment_positions(parents) * _CHILDREN_PER_NODE
            )
            nodes = pc.binary_join(
                ragged.to_lists(nodes, np.append(first_children, len(nodes))), b""
            )
            offsets = parents
        return pc.if_else(id_lists.is_valid(), nodes, None)


class _RoundTrip:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._encoder = TreeEncoder(ranks)
        self._decoder = TreeDecoder(ranks)

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        ids = self._encoder.encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, self._decoder.decode_ids(ids)], ["token_ids", "decoded"]
        )
