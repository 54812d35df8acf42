"""Exact top-k inner product search, pruned by norm and by SVD-rotated partial sums (Li et al., SIGMOD 2017).

Two Cauchy-Schwarz bounds prune most products. First, items are scanned in descending norm order, and a query stops
once the product of the two norms falls below its k-th best score. Second, in the basis of the items' singular vectors,
the leading coordinates account for most of a product, and the rest is bounded by the product of the residual norms.

Spark partitions the items into blocks by descending norm. The first block sets a score threshold for each query, and
the query is then sent only to blocks that can still reach it. Blocks that no query needs are not shuffled, and
neither side is broadcast or collected.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortwise.llm import workers
from cohortwise.llm.vectors import as_matrix, is_finite, paired_products
from cohortwise.plans.staging import stage

# Norms are grouped into log-scale buckets (shells) about 2% wide; the last bucket holds all smaller norms.
_SHELLS, _SHELLS_PER_HALVING = 512, 32
# Partial sums use enough leading rotated coordinates to capture this fraction of the items' energy.
_HEAD_ENERGY = 0.85
# Bounds are relaxed by far more than floating-point error, so ties are never pruned.
_TOLERANCE = 1e-9
_TILE_SIZE = 1024


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact integers if both have
    integer vectors, and doubles otherwise. With ``exclude_self``, the item with the query's id is skipped. Each task
    holds one block from each side, with about ``block_values`` vector components per block.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. Rows with a
    null id, a null vector or a null or non-finite component are dropped. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    workers.ship_library(items.sparkSession)
    element_types = [
        df.select("embedding").schema[0].dataType.elementType for df in (queries, items)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, items = (
        stage(_prepare_vectors(df, numeric_type), "vectors") for df in (queries, items)
    )
    query_stats, item_stats = (
        df.selectExpr(
            "count(*) AS n",
            "greatest(max(size(vector)), 1) AS width",
            "nvl(max(norm), 0) AS norm",
        ).first()
        for df in (queries, items)
    )
    if query_stats.norm * item_stats.norm >= (
        2**63 if numeric_type == "bigint" else math.inf
    ):
        raise OverflowError(
            f"The inner products of these vectors may not fit a {numeric_type}"
        )

    width = max(query_stats.width, item_stats.width)
    block_rows = max(block_values // width, 1)
    search = _Search(*_compute_principal_axes(items, width), k, exclude_self)
    bucket_offsets = _norm_bucket_offsets(items, item_stats.norm)

    # Hash each bucket's rows across its range of positions, so equal norms do not skew a single block.
    bucket = _norm_bucket(F.col("norm"), item_stats.norm)
    position = bucket_offsets[bucket] + F.pmod(
        F.xxhash64("id"), bucket_offsets[bucket + 1] - bucket_offsets[bucket]
    )
    items = items.withColumn("block", F.floor(position / block_rows))

    def search_blocks(probes: DataFrame, item_blocks: DataFrame) -> DataFrame:
        n_groups = max(math.ceil(query_stats.n / block_rows), 1)
        left = probes.withColumn(
            "group", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")
        )
        right = item_blocks.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
        )
        cogrouped = left.groupBy("group", "block").cogroup(
            right.groupBy("group", "block")
        )
        return cogrouped.applyInArrow(
            lambda a, b: search.best(a, b),
            f"query_id bigint, vec_id bigint, score {numeric_type}",
        )

    initial_probes = queries.withColumns(
        {"block": F.lit(0).cast("bigint"), "to_beat": F.lit(-math.inf)}
    )
    candidates = search_blocks(initial_probes, items.filter("block = 0"))
    if item_stats.n > block_rows:
        candidates = stage(candidates, "longest-block")
        probes = _assign_remaining_blocks(
            queries, candidates, k, item_stats.norm, bucket_offsets, block_rows
        )
        max_block = probes.agg(F.max("block")).first()[0] or 0
        candidates = candidates.unionByName(
            search_blocks(probes, items.filter(F.col("block").between(1, max_block)))
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        rows.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.max(F.col("embedding").cast(f"array<{numeric_type}>")).alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm))
    )


def _compute_principal_axes(items: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors by descending energy, and how many capture ``_HEAD_ENERGY``."""

    def compute_gram_matrix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = as_matrix(batch["vector"], width).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = items.select("vector").mapInArrow(
        compute_gram_matrix, "cell bigint, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    axes, energies, _ = np.linalg.svd(gram.reshape(width, width))
    return (
        axes,
        int(np.searchsorted(np.cumsum(energies), _HEAD_ENERGY * energies.sum())) + 1,
    )


def _norm_bucket(norm: Column, max_norm: float) -> Column:
    """Return a norm's bucket index: 0 for the largest norms, higher for smaller ones, and the last for norms <= 0."""
    bucket = F.floor(F.log2(F.try_divide(F.lit(max_norm), norm)) * _SHELLS_PER_HALVING)
    return F.greatest(F.least(bucket, F.lit(_SHELLS - 1)), F.lit(0)).cast("int")


def _norm_bucket_offsets(items: DataFrame, max_norm: float) -> Column:
    """Return an array column with the start offset of each norm bucket, followed by the total item count."""
    sizes = dict(items.groupBy(_norm_bucket(F.col("norm"), max_norm)).count().collect())
    offsets = np.cumsum([0, *(sizes.get(bucket, 0) for bucket in range(_SHELLS))])
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")


def _assign_remaining_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_norm: float,
    bucket_offsets: Column,
    block_rows: int,
) -> DataFrame:
    """Return one row per query and remaining ``block`` whose norms could reach the query's ``to_beat`` threshold."""
    kth_scores = candidates.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).alias("to_beat")
    )
    min_item_norm = F.try_divide(F.col("to_beat") * (1 - _TOLERANCE), "norm")
    last_block = F.floor(
        (bucket_offsets[_norm_bucket(min_item_norm, max_norm) + 1] - 1) / block_rows
    )
    return (
        queries.join(kth_scores, "id", "left")
        .withColumn(
            "block", F.explode(F.when(last_block > 0, F.sequence(F.lit(1), last_block)))
        )
        .withColumn("to_beat", F.coalesce("to_beat", F.lit(-math.inf)))
    )


@dataclass(frozen=True)
class _Search:
    """Top-k search over one block of items for one group of queries."""

    axes: np.ndarray
    head: int
    k: int
    exclude_self: bool

    def best(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        """Return each query's top ``k`` items among those that meet its score threshold."""
        item_arrays = self._unpack(items.sort_by([("norm", "descending")]))
        tiles = [
            queries.slice(start, _TILE_SIZE)
            for start in range(0, max(len(queries), 1), _TILE_SIZE)
        ]
        return pa.concat_tables(self._scan(tile, *item_arrays) for tile in tiles)

    def _unpack(self, rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Return ids, vectors, norms and sketches. The inner product of two sketches is an upper bound on the score."""
        vectors = as_matrix(rows["vector"], len(self.axes))
        rotated = vectors @ self.axes
        sketches = np.column_stack(
            [rotated[:, : self.head], np.linalg.norm(rotated[:, self.head :], axis=1)]
        )
        return rows["id"].to_numpy(), vectors, rows["norm"].to_numpy(), sketches

    def _scan(
        self,
        queries: pa.Table,
        ids: np.ndarray,
        vectors: np.ndarray,
        norms: np.ndarray,
        sketches: np.ndarray,
    ) -> pa.Table:
        query_ids, query_vectors, query_norms, query_sketches = self._unpack(queries)
        thresholds = queries["to_beat"].to_numpy().copy()
        query_idx = np.zeros(0, int)
        item_idx = np.zeros(0, int)
        scores = np.zeros(0, vectors.dtype)

        # Start with small steps, because nothing can be pruned until there is a score threshold.
        start, step = 0, 8 * self.k
        while start < len(ids):
            upper_bounds = query_norms * norms[start]
            cutoffs = thresholds - _TOLERANCE * upper_bounds
            active = np.flatnonzero(upper_bounds >= cutoffs)
            if not len(active):
                break
            left, right = np.nonzero(
                query_sketches[active] @ sketches[start : start + step].T
                >= cutoffs[active, None]
            )
            left, right = active[left], start + right
            if self.exclude_self:
                is_not_self = query_ids[left] != ids[right]
                left = left[is_not_self]
                right = right[is_not_self]
            exact_scores = paired_products(query_vectors, left, vectors, right)
            meets_threshold = exact_scores >= thresholds[left]

            query_idx = np.append(query_idx, left[meets_threshold])
            item_idx = np.append(item_idx, right[meets_threshold])
            scores = np.append(scores, exact_scores[meets_threshold])
            order = np.lexsort((ids[item_idx], -scores, query_idx))
            ranks = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            kth_best = order[ranks == self.k - 1]
            top_k = order[ranks < self.k]
            thresholds[query_idx[kth_best]] = scores[kth_best]
            query_idx = query_idx[top_k]
            item_idx = item_idx[top_k]
            scores = scores[top_k]
            start = start + step
            step = min(2 * step, _TILE_SIZE)
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": ids[item_idx], "score": scores}
        )
