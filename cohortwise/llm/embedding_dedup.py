"""Detect near-duplicate embeddings with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, cosine similarity c corresponds to Euclidean distance sqrt(2 - 2c). Each hash function projects a
unit vector onto a Gaussian direction, adds a random offset and quantizes the result into bins, so nearby vectors
tend to collide. Each table combines several hashes into a bucket key, and multiple tables recover pairs that a
single table misses. Every candidate pair that shares a bucket is verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm import linking, ragged, workers
from cohortwise.llm.vectors import as_matrix, is_finite, paired_products

# Bin width as a multiple of the maximum distance between linked vectors.
_WIDTH_IN_RADII = 4.0
# Unit vectors and directions are rounded to this grid so their dot products are exact in double precision. Every
# task then assigns a vector to the same bucket, regardless of the summation order in its linear algebra library.
_GRID = 2.0**20
_PROJECTIONS_PER_BATCH = 2**18


def collision_probability(distance: float, bin_width: float) -> float:
    """Return the probability that one hash function maps two vectors at ``distance`` to the same bin."""
    ratio = bin_width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


class PStableLSH:
    """LSH tables tuned to the dataset size and target recall.

    The number of hashes per table is chosen so a vector rarely collides with any of ``n_vectors`` unrelated vectors.
    The number of tables is chosen so a pair at the similarity threshold is found with probability ``recall``.
    """

    def __init__(
        self,
        dimensions: int,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ):
        radius = max(math.sqrt(2 - 2 * min_cosine), 0.01)
        self._width = _WIDTH_IN_RADII * radius
        p_near, p_far = (
            collision_probability(distance, self._width)
            for distance in (radius, math.sqrt(2))
        )
        self.per_table = math.ceil(math.log(4 * max(n_vectors, 1)) / -math.log(p_far))
        self.tables = math.ceil(
            math.log1p(-recall) / math.log1p(-(p_near**self.per_table))
        )

        rng = np.random.default_rng(seed)
        self._directions = (
            np.round(
                rng.normal(size=(dimensions, self.tables * self.per_table)) * _GRID
            )
            / _GRID
        )
        self._shifts = rng.uniform(0, self._width, self.tables * self.per_table)
        self._multipliers = rng.integers(2**63, size=self.per_table) | 1
        self._min_cosine = min_cosine

    def bucket_lists(self, vectors: pa.Array) -> pa.ListArray:
        """Return each vector's bucket keys, one per hash table."""
        return ragged.to_lists(
            self._buckets(*self._unpack(vectors)).ravel(),
            np.arange(len(vectors) + 1) * self.tables,
        )

    def verify(self, batch: pa.RecordBatch) -> Iterator[linking.Pairs]:
        """Yield candidate pairs from a batch of cells that share a label and meet the cosine similarity threshold.

        Pairs are deduplicated across tables, so each is checked only at its first collision.
        """
        matrix, sq_norms = self._unpack(batch["vector"])
        buckets = self._buckets(matrix, sq_norms)
        labels = batch["label"].dictionary_encode().indices.to_numpy()
        for pairs in linking.iter_candidate_pairs(batch):
            left, right = linking.deduplicate_candidate_pairs(batch, buckets, *pairs)
            cosines = paired_products(matrix, left, matrix, right) / np.sqrt(
                sq_norms[left] * sq_norms[right]
            )
            is_match = (cosines >= self._min_cosine) & (labels[left] == labels[right])
            yield left[is_match], right[is_match]

    def _unpack(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors as doubles, each scaled by a power of two to avoid overflow, and their squared norms."""
        matrix = as_matrix(vectors, len(self._directions)).astype(float)
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return matrix, (matrix * matrix).sum(axis=1)

    def _buckets(self, matrix: np.ndarray, sq_norms: np.ndarray) -> np.ndarray:
        unit_vectors = np.round(matrix / np.sqrt(sq_norms)[:, None] * _GRID) / _GRID
        buckets = []
        for chunk in np.array_split(
            unit_vectors,
            len(unit_vectors) * len(self._shifts) // _PROJECTIONS_PER_BATCH + 1,
        ):
            bins = np.floor(
                (chunk @ self._directions + self._shifts) / self._width
            ).astype(np.int64)
            buckets.append(
                bins.reshape(len(chunk), self.tables, self.per_table)
                @ self._multipliers
            )
        return np.vstack(buckets)


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float,
    recall: float = 0.99,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link near-duplicate ``vectors`` (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept``. Other input columns are ignored.
    Every link has a similarity of at least ``min_cosine``. Pairs at the threshold are found with probability
    ``recall``, more similar pairs with higher probability, and exact duplicates always. Each task compares two
    blocks of about ``block_rows`` vectors at a time.

    A row is never linked if its label is null, or its vector is null, zero or has a null or non-finite element.
    Shorter vectors are zero-padded. Repeated rows count as exact duplicates. Rows with null ids are linked normally,
    but ``component_id`` is null only if every member's id is null. Empty input produces an empty result.
    """
    if not (0.5 <= min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be from 0.5 to 1, and recall between 0 and 1")
    vector = F.col("embedding")
    label = F.col("label").cast("string")
    is_valid = (
        label.isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda value: value != 0)
    )
    digest = F.when(is_valid, F.unhex(F.md5(F.to_json(F.struct(label, vector)))))
    df = vectors.select(F.col("vec_id").cast("bigint"), digest, label, vector).toDF(
        "id", "digest", "label", "vector"
    )
    nodes = linking.deduplicate_by_digest(df.filter("digest IS NOT NULL"))

    label_stats = nodes.groupBy("label").agg(
        F.max(F.size("vector")).alias("width"), F.count("*").alias("n")
    )
    dimensions, n_vectors = label_stats.agg(F.max("width"), F.max("n")).first()
    lsh = PStableLSH(dimensions or 1, n_vectors or 0, min_cosine, recall, seed)

    # Count bucket members without the vectors first, so vectors are shuffled only to buckets with multiple members.
    spark = vectors.sparkSession
    buckets = workers.apply_model(
        spark, lsh.bucket_lists, F.col("vector"), "array<bigint>"
    )
    members = nodes.select(
        "node", "label", F.posexplode_outer(buckets).alias("table", "key")
    ).selectExpr("table", "xxhash64(label, key) AS bucket", "node", "1 AS weight")
    broadcast_lsh = workers.share(spark, lsh)
    payload = nodes.select("node", "copies", "label", "vector")
    links = linking.find_links(
        linking.seats(members, block_rows),
        payload,
        lambda batch: broadcast_lsh.value.verify(batch),
    )
    return linking.assign_clusters(df, nodes, links).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )
