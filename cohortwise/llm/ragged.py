"""Ragged arrays stored as flat NumPy values plus offsets, matching Arrow's string and list layout.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Ragged = tuple[np.ndarray, np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_WINDOWS_PER_BLOCK = 2**18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def from_lists(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert numeric Arrow lists to a ragged array. The input must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_binary(strings: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of an Arrow string or binary array. The input must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return an Arrow binary array with the raw bytes of each sequence."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    joined = from_binary(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_words(texts: pa.Array) -> Ragged:
    """Lowercase each text, split it on whitespace and hash the words."""
    # Arrow's split reads one character past trailing whitespace and won't split there if those bytes are invalid UTF-8.
    word_lists = pc.utf8_split_whitespace(
        pc.utf8_rtrim_whitespace(pc.utf8_lower(texts))
    )
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return hash_strings(words)[is_word], lengths_to_offsets(
        segment_sums(is_word, word_lists.offsets.to_numpy())
    )


def iter_window_hash_blocks(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[Ragged]:
    """Yield hashes of sliding windows of ``width`` values in bounded blocks, each with offsets for all sequences.

    A sequence shorter than ``width`` is zero-padded to one window. An empty sequence produces no windows.
    """
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(values, np.repeat(offsets[1:], padding), 0)
    padded_offsets = lengths_to_offsets(lengths + padding)
    is_full_window = np.ones(len(padded), bool)
    is_full_window[padded_offsets[1:][lengths > 0, None] - np.arange(1, width)] = False

    for start in range(0, max(len(padded), 1), _WINDOWS_PER_BLOCK):
        block = padded[start : start + _WINDOWS_PER_BLOCK + width - 1].astype(np.uint64)
        hashes = block.copy()
        for shift in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes[:-shift] += block[shift:]
        window_starts = np.flatnonzero(
            is_full_window[start : start + _WINDOWS_PER_BLOCK]
        )
        yield mix64(hashes[window_starts]), np.searchsorted(
            window_starts, padded_offsets - start
        )


def hash_windows(values: np.ndarray, offsets: np.ndarray, width: int) -> Ragged:
    """Combine all blocks from :func:`iter_window_hash_blocks` into one ragged array."""
    block_hashes, block_offsets = zip(*iter_window_hash_blocks(values, offsets, width))
    return np.concatenate(block_hashes), sum(block_offsets)
