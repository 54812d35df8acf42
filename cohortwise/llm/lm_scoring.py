"""Scores documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on the in-domain documents, and the background model on the whole corpus. Both use the
same order, smoothing and vocabulary, so their per-token losses are directly comparable.

The vocabulary and n-gram counts grow with the corpus, so both stay distributed. Documents are batched into *chunks*,
and words and n-grams are keyed by 64-bit hashes, which are range-partitioned into *shards*. Each chunk sends its local
counts to the shards twice: word counts to determine vocabulary membership, then n-gram counts to look up the
corpus-wide totals. This limits skew, as a shard receives even the most frequent key only once per chunk.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortwise.llm import ragged, workers
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.staging import stage

# Special token keys, which share the key space with word hashes. Key 0 means 'no n-gram'.
_START, _END, _UNKNOWN = 1, 2, 3
_MIN_WORD_COUNT = 2
MAX_ORDER = 4

_MODELS = ("target", "background")
_COUNTS_SCHEMA = "shard bigint, chunk bigint, counts binary"
_VOCABULARY_SCHEMA = "shard bigint, chunk bigint, known binary, n_words bigint"
_SCORES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_bits double, background_bits double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    vocabulary_size: int | None = None,
    smoothing: float = 500.0,
    chunk_bytes: int = 2**22,
    shard_ngrams: int = 2**22,
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) against the subset listed in ``target_ids`` (``doc_id``).

    Returns ``doc_id``, ``in_target``, ``n_tokens``, each model's mean loss in bits per token, and ``score``
    (``target_bits - background_bits``) for each row. Lower scores are closer to the target. Other columns are ignored.

    Tokens are the lowercased words plus an end token. The vocabulary contains every word that occurs at least twice;
    the rest map to the unknown token. If set, ``vocabulary_size`` limits it to at most that many of the most frequent
    words, with ties kept or dropped together. Words and n-grams are compared by 64-bit hashes. Unigrams use add-one
    smoothing, and each higher order uses the next lower order as a prior with ``smoothing`` pseudo-counts. Scoring is
    leave-one-out: a row's own counts are excluded, so being in the target gives it no advantage.

    A null or blank text has only the end token. Duplicate rows are each counted, and a null id is never in the target.
    With no target documents, the target model is uniform. Empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER or (vocabulary_size or 0) < 0:
        raise ValueError(
            f"The order must be from 1 to {MAX_ORDER}, and the vocabulary's size must not be negative"
        )
    chunks = stage(_build_chunks(docs, chunk_bytes), "lm-chunks")

    chunk_docs = chunks.selectExpr(
        "chunk", "posexplode(arrays_zip(doc_ids, lengths)) AS (place, doc)"
    ).selectExpr(
        "chunk", "place", "doc.doc_ids AS doc_id", "doc.lengths - 1 AS n_tokens"
    )
    targets = target_ids.select(
        F.col("doc_id").cast("bigint"), F.lit(True).alias("in_target")
    ).distinct()
    per_chunk = lookup_join(chunk_docs, targets, "doc_id").groupBy("chunk")
    chunk_stats = stage(
        per_chunk.agg(
            F.expr("collect_list(if(in_target, place, NULL)) AS target_places"),
            F.expr("sum(if(in_target, n_tokens, 0)) AS target"),
            F.expr("sum(n_tokens) AS background"),
        ),
        "lm-targets",
    )
    n_tokens = (
        chunk_stats.selectExpr(
            *(f"nvl(sum({model}), 0) AS {model}" for model in _MODELS)
        )
        .first()
        .asDict()
    )

    n_shards = max(math.ceil(order * n_tokens["background"] / shard_ngrams), 1)
    vocabulary = stage(
        _build_vocabulary(chunks, n_shards, vocabulary_size), "lm-vocabulary"
    )
    n_words = vocabulary.selectExpr("nvl(sum(n_words), 0)").first()[0]

    models = _ModelParams(order, smoothing, n_words + 2, n_tokens, n_shards)
    enriched = chunks.join(
        chunk_stats.join(vocabulary, "chunk").select("chunk", "target_places", "known"),
        "chunk",
    )
    totals = (
        enriched.mapInArrow(models.tally, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _COUNTS_SCHEMA)
    )
    cogrouped = enriched.groupBy("chunk").cogroup(totals.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda chunk, counts: models.score(chunk, counts), _SCORES_SCHEMA
    )


def _build_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per ``chunk`` with its ``doc_ids``, ``lengths`` and ``words``, including start and end tokens.

    Words are dictionary-encoded as indices into the chunk's ``lexicon``, which holds the sorted keys and their counts.
    """

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = ragged.hash_words(batch["text"])
            bounds = np.repeat(offsets, 2)[1:-1]
            markers = np.tile([_START, _END], len(batch))
            keys, word_ids, counts = np.unique(
                np.insert(hashes, bounds, markers),
                return_inverse=True,
                return_counts=True,
            )
            batch_offsets = np.array([0, len(batch)])
            lists = [
                ragged.to_lists(values, batch_offsets)
                for values in (batch["doc_id"], np.diff(offsets) + 2)
            ]
            packed = [
                _pack(columns, np.array([0, len(columns[0])]))
                for columns in ([word_ids], [keys, counts])
            ]
            yield pa.record_batch(
                [*lists, *packed], ["doc_ids", "lengths", "words", "lexicon"]
            )

    schema = (
        "doc_ids array<bigint>, lengths array<bigint>, words binary, lexicon binary"
    )
    chunks = workers.map_text_partitions(
        docs, encode_chunks, schema, F.col("doc_id").cast("bigint"), budget=chunk_bytes
    )
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def _build_vocabulary(
    chunks: DataFrame, n_shards: int, max_size: int | None
) -> DataFrame:
    """Flag each ``chunk``'s in-vocabulary lexicon keys in ``known``. ``n_words`` sums to the vocabulary size."""

    def shard_word_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            (keys, counts), _ = _unpack(row["lexicon"], 2)
            yield _partition_by_shard(row["chunk"][0], n_shards, keys, counts)

    per_shard = (
        chunks.select("chunk", "lexicon")
        .mapInArrow(shard_word_counts, _COUNTS_SCHEMA)
        .groupBy("shard")
    )
    min_count = (
        _MIN_WORD_COUNT
        if max_size is None
        else _find_count_threshold(per_shard, max_size)
    )

    def flag_known_words(tallies: pa.Table) -> pa.Table:
        shard = _Shard(tallies, 1)
        is_special = shard.keys <= _END
        is_frequent = shard.totals[0] >= min_count
        n_words = np.zeros(len(tallies), np.int64)
        n_words[0] = np.count_nonzero(is_frequent & ~is_special)
        known = _pack([(is_special | is_frequent)[shard.numbers]], shard.offsets)
        return pa.table(
            {
                "shard": tallies["shard"],
                "chunk": tallies["chunk"],
                "known": known,
                "n_words": n_words,
            }
        )

    per_chunk = per_shard.applyInArrow(flag_known_words, _VOCABULARY_SCHEMA).groupBy(
        "chunk"
    )
    sorted_by_shard = F.sort_array(F.collect_list(F.struct("shard", "known")))
    return per_chunk.agg(
        sorted_by_shard["known"].alias("known"), F.sum("n_words").alias("n_words")
    )


def _find_count_threshold(per_shard: GroupedData, max_size: int) -> int:
    """Return the minimum word count that limits the vocabulary to at most ``max_size`` words."""

    def sum_word_counts(tallies: pa.Table) -> pa.Table:
        shard = _Shard(tallies, 1)
        return pa.table({"n": shard.totals[0][shard.keys > _END]})

    counts = per_shard.applyInArrow(sum_word_counts, "n bigint").filter(
        F.col("n") >= _MIN_WORD_COUNT
    )
    histogram = (
        counts.groupBy("n").count().orderBy(F.desc("n")).limit(max_size).toArrow()
    )
    valid_thresholds = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_size
    ]
    return int(valid_thresholds.min(initial=2**62))


def _aggregate_shard_counts(tallies: pa.Table) -> pa.Table:
    """Replace each chunk's local n-gram counts in a shard with the corpus-wide totals, preserving their order."""
    shard = _Shard(tallies, len(_MODELS))
    counts = _pack([totals[shard.numbers] for totals in shard.totals], shard.offsets)
    return tallies.select(["shard", "chunk"]).append_column("counts", counts)


def _partition_by_shard(
    chunk_id: pa.Scalar, n_shards: int, keys: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    """Range-partition a chunk's sorted keys and their counts into one row per shard, preserving key order."""
    shard_ids, sizes = np.unique((keys >> 32) * n_shards >> 32, return_counts=True)
    packed = _pack([keys, *counts], ragged.lengths_to_offsets(sizes))
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int64),
            "chunk": pa.repeat(chunk_id, len(shard_ids)),
            "counts": packed,
        }
    )


def _pack(columns: list[np.ndarray], offsets: np.ndarray) -> pa.BinaryArray:
    """Compress each segment of the 64-bit columns. Bytes are grouped by significance, as high bytes are often zero."""
    byte_planes = (
        np.stack(columns, axis=1, dtype="<u8", casting="unsafe").view(np.uint8).T
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [
            compress(byte_planes[:, start:stop].tobytes())
            for start, stop in pairwise(offsets)
        ],
        pa.binary(),
    )


def _unpack(blobs: pa.Array | pa.ChunkedArray, n_columns: int) -> ragged.Ragged:
    """Decompress the output of :func:`_pack` into the original columns and offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    segments = [
        np.frombuffer(decompress(blob.as_py()), np.uint8)
        .reshape(8 * n_columns, -1)
        .T.copy()
        for blob in blobs
    ]
    return np.concatenate(segments).view("<u8").T, ragged.lengths_to_offsets(
        [len(segment) for segment in segments]
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


class _Shard:
    """A shard's distinct ``keys`` and their ``totals``. ``numbers`` maps each input key to its index in ``keys``."""

    def __init__(self, tallies: pa.Table, n_counts: int):
        (keys, *counts), self.offsets = _unpack(tallies["counts"], 1 + n_counts)
        encoded = pa.array(keys).dictionary_encode()
        self.keys = encoded.dictionary.to_numpy()
        self.numbers = encoded.indices.to_numpy()
        self.totals = [
            np.bincount(self.numbers, column).astype(np.int64) for column in counts
        ]


class _Chunk:
    """The n-grams of a chunk. ``numbers[k, i]`` is the index in ``ngrams`` of the (k + 1)-gram ending at word i."""

    def __init__(self, row: pa.RecordBatch | pa.Table, order: int):
        (word_ids,), _ = _unpack(row["words"], 1)
        (lexicon, _), _ = _unpack(row["lexicon"], 2)
        (is_known,), _ = _unpack(row["known"][0].values, 1)
        words = np.where(is_known, lexicon, _UNKNOWN)[word_ids]
        self.offsets = ragged.lengths_to_offsets(row["lengths"][0].values.to_numpy())
        self.in_target = np.zeros(len(self.offsets) - 1, bool)
        self.in_target[row["target_places"][0].values.to_numpy()] = True

        # N-grams that would cross a document boundary get key 0.
        keys = np.zeros((order, len(words)), np.uint64)
        keys[0] = words
        for lower_order, higher_order in zip(keys, keys[1:]):
            hashes = ragged.mix64(lower_order[:-1] * ragged.GOLDEN_GAMMA + words[1:])
            higher_order[1:] = np.where(
                (lower_order[:-1] != 0) & (words[1:] != _START), hashes, 0
            )
        self.ngrams, self.numbers = np.unique(keys, return_inverse=True)


@dataclass(frozen=True)
class _ModelParams:
    """The parameters of both models that are sent to every task. Excludes the n-gram counts."""

    order: int
    smoothing: float
    n_outcomes: int
    n_tokens: dict[str, int]
    shards: int

    def tally(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each n-gram, yielding one row per chunk and shard."""
        for row in _rows(batches):
            chunk = _Chunk(row, self.order)
            target_ngram_ids = chunk.numbers[
                :, np.repeat(chunk.in_target, np.diff(chunk.offsets))
            ]
            counts = (
                np.bincount(ids.ravel(), minlength=len(chunk.ngrams))
                for ids in (target_ngram_ids, chunk.numbers)
            )
            yield _partition_by_shard(
                row["chunk"][0], self.shards, chunk.ngrams, *counts
            )

    def score(self, row: pa.Table, shard_totals: pa.Table) -> pa.Table:
        """Score a chunk's documents using the corpus-wide n-gram counts from each shard."""
        chunk = _Chunk(row, self.order)
        corpus_counts, _ = _unpack(
            shard_totals.sort_by("shard")["counts"], len(_MODELS)
        )
        doc_indices = ragged.segment_ids(chunk.offsets)
        n_tokens = np.diff(chunk.offsets) - 1
        in_doc_counts = [
            _count_occurrences(ngram_ids * len(n_tokens) + doc_indices)
            for ngram_ids in chunk.numbers
        ]

        bits = {}
        for model, totals, in_training in zip(
            _MODELS, corpus_counts.astype(float), (chunk.in_target[doc_indices], True)
        ):
            counts = [
                np.where(
                    chunk.ngrams[ngram_ids] != 0,
                    totals[ngram_ids] - in_doc_count * in_training,
                    0,
                )
                for ngram_ids, in_doc_count in zip(chunk.numbers, in_doc_counts)
            ]
            probs = (counts[0] + 1) / (
                self.n_tokens[model]
                - n_tokens[doc_indices] * in_training
                + self.n_outcomes
            )
            for context_counts, ngram_counts in zip(counts, counts[1:]):
                probs = (ngram_counts + self.smoothing * probs) / (
                    np.roll(context_counts, 1) + self.smoothing
                )
            # The start token is not predicted, so it contributes no loss.
            probs[chunk.offsets[:-1]] = 1
            bits[f"{model}_bits"] = (
                ragged.segment_sums(-np.log2(probs), chunk.offsets, np.float64)
                / n_tokens
            )

        doc_columns = {
            "doc_id": row["doc_ids"][0].values,
            "in_target": chunk.in_target,
            "n_tokens": n_tokens,
        }
        return pa.table(
            {
                **doc_columns,
                **bits,
                "score": bits["target_bits"] - bits["background_bits"],
            }
        )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
