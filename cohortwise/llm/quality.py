"""A quality classifier based on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Every word has a sparse random index vector, and its context vector is the sum of the index vectors of its
neighbours throughout the corpus. Partial sums can be merged across tasks, so fitting takes a single pass. Each
document's word vectors are pooled into features, which a small network maps to a probability.

Words are case-sensitive, and punctuation and line breaks count as words. They are hashed into a fixed number of
slots, which bounds the model size regardless of the vocabulary size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm import ragged, workers
from cohortwise.llm.draws import uniform
from cohortwise.llm.network import TwoLayerNetwork
from cohortwise.llm.pretokens import PreTokenizer

_NONZEROS = 4
_WORDS_PER_BATCH = 2048
# The pooled direction is high-dimensional, so down-weight it to avoid overfitting small samples.
_DIRECTION_FEATURE_WEIGHT = 0.3


class RandomIndex:
    """Hashes each word to a slot, and assigns each slot a sparse index vector with random coordinates and signs."""

    def __init__(self, slots: int, dimensions: int, seed: int):
        rng = np.random.default_rng(seed)
        self.shape = (slots, dimensions)
        self._coordinates = (
            rng.random(self.shape).argsort(axis=1)[:, :_NONZEROS].T.copy()
        )
        self._signs = rng.choice([-1, 1], (_NONZEROS, slots))
        self._splitter = PreTokenizer()

    def words(self, texts: pa.Array) -> ragged.Ragged:
        """Return the hash slots of each text's words."""
        tokens, offsets = self._splitter.split(texts)
        return (ragged.hash_strings(tokens) % self.shape[0]).astype(np.int64), offsets

    def add(
        self, vectors: np.ndarray, target_slots: np.ndarray, source_slots: np.ndarray
    ) -> None:
        """Add each source slot's index vector to the corresponding target row of ``vectors``, in place."""
        # add.at is ten times slower unless both arrays share the same dtype object, which unpickled arrays do not.
        for coordinates, signs in zip(
            self._coordinates, self._signs.astype(vectors.dtype)
        ):
            np.add.at(
                vectors.reshape(-1),
                target_slots * self.shape[1] + coordinates[source_slots],
                signs[source_slots],
            )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


class WordVectors:
    """Embeds a word as its index vector plus its context vector, with the common context direction projected out."""

    def __init__(self, index: RandomIndex, contexts: np.ndarray):
        index_vectors = np.zeros(index.shape, np.float32)
        all_slots = np.arange(index.shape[0])
        index.add(index_vectors, all_slots, all_slots)
        common = _l2_normalize(contexts.sum(axis=0))
        self._index = index
        self._vectors = _l2_normalize(
            _l2_normalize(index_vectors)
            + _l2_normalize(contexts - np.outer(contexts @ common, common))
        )
        self.emphasis = np.array(
            [_DIRECTION_FEATURE_WEIGHT] * index.shape[1] + [1.0] * 3
        )
        self.n_features = len(self.emphasis)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector (direction and norm) and the mean cosine similarity of adjacent words.

        The last feature is the expected norm of the mean of equally many random vectors, which plateaus in long texts.
        """
        words, offsets = self._index.words(texts)
        vector_sums = np.zeros((len(texts), self._index.shape[1]))
        cosine_sums = np.zeros(len(texts))
        for i, text_words in enumerate(np.split(words, offsets[1:-1])):
            for start in range(0, len(text_words), _WORDS_PER_BATCH):
                vectors = self._vectors.take(
                    text_words[start : start + _WORDS_PER_BATCH + 1], axis=0
                )
                vector_sums[i] += vectors[:_WORDS_PER_BATCH].sum(axis=0)
                cosine_sums[i] += (vectors[:-1] * vectors[1:]).sum()
        n_words = np.maximum(np.diff(offsets), 1)
        means = vector_sums / n_words[:, None]
        scalar_features = [
            np.linalg.norm(means, axis=1),
            cosine_sums / n_words,
            n_words**-0.5,
        ]
        return np.column_stack([_l2_normalize(means), *scalar_features]).astype(
            np.float32
        )

    def pool_to_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return the features from :meth:`pool` as one Arrow list per text."""
        return ragged.to_lists(
            self.pool(texts).ravel(), np.arange(len(texts) + 1) * self.n_features
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted word vectors and network."""

    vectors: WordVectors
    network: TwoLayerNetwork

    def rate_quality(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of label 1, rounded so that the result does not depend on batching."""
        return pa.array(self.network.probabilities(self.vectors.pool(texts)).round(9))


def fit_word_vectors(
    docs: DataFrame, slots: int = 2**14, dimensions: int = 64, seed: int = 0
) -> WordVectors:
    """Fit word vectors on the full ``text`` of every document. Each task emits at most one row per slot."""
    index = RandomIndex(slots, dimensions, seed)
    shared_index = workers.share(docs.sparkSession, index)

    def accumulate_contexts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        contexts = np.zeros((slots, dimensions), np.int64)
        for batch in batches:
            words, offsets = shared_index.value.words(batch["text"])
            bigram_ends = np.flatnonzero(ragged.segment_positions(offsets) > 0)
            shared_index.value.add(contexts, words[bigram_ends], words[bigram_ends - 1])
            shared_index.value.add(contexts, words[bigram_ends - 1], words[bigram_ends])
        nonzero_slots = np.flatnonzero(contexts.any(axis=1))
        lists = ragged.to_lists(
            contexts[nonzero_slots].ravel(),
            np.arange(len(nonzero_slots) + 1) * dimensions,
        )
        yield pa.record_batch({"slot": nonzero_slots, "context": lists})

    context_sum = F.expr(
        f"array({', '.join(f'sum(context[{i}])' for i in range(dimensions))})"
    )
    partial_sums = workers.map_text_partitions(
        docs, accumulate_contexts, "slot bigint, context array<bigint>"
    )
    totals = partial_sums.groupBy("slot").agg(context_sum.alias("context")).toArrow()
    contexts = np.zeros((slots, dimensions), np.float32)
    contexts[totals["slot"].to_numpy()] = ragged.from_lists(totals["context"])[
        0
    ].reshape(-1, dimensions)
    return WordVectors(index, contexts)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    hidden: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all ``docs``, and train the network on ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    The network is trained on a reproducible random sample of at most ``max_examples`` labelled documents, which also
    bounds the data broadcast and collected. Null and unmatched labels are ignored. An id with several labels uses the
    lowest, and an id with several texts yields one example. Unless both classes are present, all texts get the same
    score: the smoothed positive rate, which is 0.5 when there are no labels.
    """
    vectors = fit_word_vectors(docs, seed=seed)
    labelled = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", uniform(seed, "doc_id"))
    )
    # Downsample first to keep the input to the final sort close to the sample size.
    downsampled = labelled.filter(F.col("draw") * labelled.count() < 2 * max_examples)
    sample = downsampled.orderBy("draw", "doc_id").limit(max_examples)

    pooled = workers.apply_model(
        docs.sparkSession,
        vectors.pool_to_lists,
        workers.sanitized_text(),
        "array<float>",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "draw", "label", pooled.alias("features"))
        .groupBy("doc_id", "draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    features = ragged.from_lists(examples["features"])[0].reshape(
        -1, vectors.n_features
    )
    network = TwoLayerNetwork(
        features, examples["label"].to_numpy(), hidden, seed, vectors.emphasis
    )
    return QualityModel(vectors, network)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` has label 1, and ``predicted`` (1 if ``score >= 0.5``).

    Reads only ``text`` and requires no shuffle. A null text is scored as an empty string, whose pooled vector is all
    zeros. All rows are preserved, including duplicates and null ids. Existing ``score`` and ``predicted`` columns are
    overwritten.
    """
    score = _predict_quality(docs, model)
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, with their columns unchanged."""
    return docs.filter(_predict_quality(docs, model) >= min_score)


def _predict_quality(docs: DataFrame, model: QualityModel) -> Column:
    return workers.apply_model(
        docs.sparkSession, model.rate_quality, workers.sanitized_text(), "double"
    )
