"""Cluster near duplicates from hash buckets without materializing a row per pair.

* Exact duplicates are first collapsed into one *node*, however many there are.
* A bucket too large for one task is split into blocks, and each pair of blocks forms a *cell*. A small bucket is a
  single cell. Bucket sizes are not capped, and the cells of a skewed bucket are distributed across executors.
* A pair that shares a bucket in several hash tables is assigned to the first of them, so it is counted exactly once.
* Each task returns, per node, its link count and one edge of a spanning forest.
* When only clusters are needed, the nodes of a skewed bucket are first compared with a representative node, its *hub*.
  Nodes then known to share a cluster are *settled*: they are still compared with all other nodes in the bucket, but no
  longer with each other.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm import ragged, workers
from cohortwise.plans.components import connected_components
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.staging import stage

Pairs = tuple[np.ndarray, np.ndarray]

_BUCKET_KEY = ("table", "bucket")
CELL_KEY = (*_BUCKET_KEY, "low", "high")
# A cell assignment places a node in either the low or the high block of a cell.
ASSIGNMENT_SCHEMA = {
    "table": "int",
    "bucket": "bigint",
    "low": "int",
    "high": "int",
    "block": "int",
    "node": "bigint",
}

_PAIRS_PER_BATCH = 2**16
_ROWS_PER_BATCH, _BYTES_PER_BATCH = 4096, 2**23


def deduplicate_by_digest(rows: DataFrame) -> DataFrame:
    """Stage one row per ``digest``, with a ``node`` id, the row count (``copies``) and the smallest ``id``.

    All other columns must be identical for rows with the same digest.
    """
    payload = [
        F.first(name).alias(name)
        for name in rows.columns
        if name not in ("id", "digest")
    ]
    nodes = rows.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *payload
    )
    return stage(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")


def seats(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign ``members`` (``table``, ``bucket``, ``node``, ``weight``) to cells, skipping single-member buckets.

    Each pair in a bucket is compared in exactly one cell, unless the optional ``is_settled`` column is true for both.
    """
    if "is_settled" not in members.columns:
        members = members.withColumn("is_settled", F.lit(False))
    block_counts = [
        _block_count(block_weight, predicate)
        for predicate in ("NOT is_settled", "is_settled")
    ]
    buckets = (
        members.groupBy(*_BUCKET_KEY)
        .agg(
            F.count("*").alias("n"),
            block_counts[0].alias("open"),
            block_counts[1].alias("settled"),
        )
        .filter("n > 1 AND open > 0")
        .drop("n")
    )
    return (
        lookup_join(members.drop("weight"), buckets, *_BUCKET_KEY, how="inner")
        .selectExpr(
            "*",
            "int(if(is_settled, open, 0) + pmod(xxhash64(node), if(is_settled, settled, open))) AS block",
            "explode(sequence(0, open + if(is_settled, 0, settled) - 1)) AS other",
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*ASSIGNMENT_SCHEMA)
    )


def _block_count(block_weight: int, predicate: str = "true") -> Column:
    return F.expr(
        f"int(least(count_if({predicate}), ceil(sum(if({predicate}, weight, 0)) / {block_weight})))"
    )


def heavy_members(members: DataFrame, block_weight: int) -> DataFrame:
    """Stage the ``members`` of skewed buckets, meaning those that span more than one block."""
    skewed_buckets = (
        members.groupBy(*_BUCKET_KEY)
        .agg(_block_count(block_weight).alias("blocks"))
        .filter("blocks > 1")
    )
    return stage(
        lookup_join(members, skewed_buckets, *_BUCKET_KEY, how="left_semi"),
        "heavy-members",
    )


def assign_hub_cells(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign ``members`` to cells in table 0 so that each is compared only with its buckets' hubs, once per hub.

    A bucket's hub is the node that appears in the most buckets, which makes it representative of its group.
    """
    bucket_counts = members.groupBy("node").count()
    per_bucket = lookup_join(members, bucket_counts, "node").groupBy(*_BUCKET_KEY)
    hubs = per_bucket.agg(F.max(F.struct("count", "node"))["node"].alias("hub"))
    pairs = (
        lookup_join(members, hubs, *_BUCKET_KEY)
        .filter("node <> hub")
        .select("hub", "node", "weight")
    )
    distinct_pairs = stage(pairs.distinct(), "spokes")
    block_counts = distinct_pairs.groupBy("hub").agg(
        _block_count(block_weight).alias("blocks")
    )
    return (
        lookup_join(distinct_pairs, block_counts, "hub")
        .selectExpr(
            "0 AS table",
            "hub AS bucket",
            "0 AS low",
            "int(1 + pmod(xxhash64(node), blocks)) AS high",
            "node",
        )
        .selectExpr(*CELL_KEY, "stack(2, low, bucket, high, node) AS (block, node)")
        .distinct()
    )


def settled_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Stage (``table``, ``bucket``, ``node``) for each bucket's highest-weight connected component of ``links``."""
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    linked = stage(
        lookup_join(members, components, "node", how="inner"), "linked-members"
    )
    weights = linked.groupBy(*_BUCKET_KEY, "component").agg(
        F.sum("weight").alias("weight")
    )
    top_components = weights.groupBy(*_BUCKET_KEY).agg(
        F.max(F.struct("weight", "component"))["component"].alias("component")
    )
    settled = lookup_join(
        linked, top_components, *_BUCKET_KEY, "component", how="left_semi"
    )
    return stage(settled.select(*_BUCKET_KEY, "node"), "settled-members")


def map_cells(
    seated: DataFrame,
    nodes: DataFrame,
    examine: Callable[[pa.RecordBatch], pa.RecordBatch],
    returns: str,
) -> DataFrame:
    """Join the cell assignments in ``seated`` to ``nodes`` and apply ``examine`` to batches of complete cells."""
    workers.ship_library(seated.sparkSession)
    rows = (
        lookup_join(seated, nodes, "node", how="inner")
        .repartition(*CELL_KEY)
        .sortWithinPartitions(*CELL_KEY, "block")
    )
    return rows.mapInArrow(
        lambda batches: map(examine, _rebatch_by_cell(batches)), returns
    )


def _run_starts(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    is_boundary = np.zeros(len(batch) - 1, bool)
    for values in (batch[name].to_numpy() for name in columns):
        is_boundary |= values[1:] != values[:-1]
    return np.flatnonzero(np.append(True, is_boundary))


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        chunk_size = min(
            max(len(batch) * _BYTES_PER_BATCH // max(batch.nbytes, 1), 1),
            _ROWS_PER_BATCH,
        )
        for start in range(0, len(batch), chunk_size):
            rows = pa.concat_batches([*pending, batch.slice(start, chunk_size)])
            last_cell_start = _run_starts(rows, *CELL_KEY)[-1]
            if last_cell_start:
                yield rows.slice(0, last_cell_start)
            pending = [rows.slice(last_cell_start)]
    yield from pending


def iter_candidate_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield the row indices of the candidate pairs in a batch of cells, in bounded-size chunks."""

    def get_run_ends(*columns: str) -> np.ndarray:
        offsets = np.append(_run_starts(batch, *columns), len(batch))
        return np.repeat(offsets[1:], np.diff(offsets))

    # Within one block, pair each row with all later rows. Across two, pair each low-block row with all high-block rows.
    is_same_block = batch["low"].to_numpy() == batch["high"].to_numpy()
    right_starts = np.where(
        is_same_block, np.arange(len(batch)) + 1, get_run_ends(*CELL_KEY, "block")
    )
    pair_counts = get_run_ends(*CELL_KEY) - right_starts
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(pair_counts) // _PAIRS_PER_BATCH, prepend=-1)
    )
    for start, stop in pairwise([*chunk_starts, len(batch)]):
        offsets = ragged.lengths_to_offsets(pair_counts[start:stop])
        left = start + ragged.segment_ids(offsets)
        yield left, right_starts[left] + ragged.segment_positions(offsets)


def deduplicate_candidate_pairs(
    batch: pa.RecordBatch, buckets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Pairs:
    """Drop pairs that share a bucket in an earlier table. ``buckets`` has a row per assignment and a column per table."""
    tables = batch["table"].to_numpy()
    for earlier_table in range(tables[left].max(initial=0)):
        keys = buckets[:, earlier_table]
        is_new = (keys[left] != keys[right]) | (tables[left] <= earlier_table)
        left, right = left[is_new], right[is_new]
    return left, right


def find_links(
    seated: DataFrame,
    nodes: DataFrame,
    verify: Callable[[pa.RecordBatch], Iterable[Pairs]],
) -> DataFrame:
    """Stage the links that ``verify`` finds in the cells, aggregated to (``node``, ``n_links``, ``root``)."""

    def aggregate_links(batch: pa.RecordBatch) -> pa.RecordBatch:
        node_ids, node_indices = np.unique(
            batch["node"].to_numpy(), return_inverse=True
        )
        copies = batch["copies"].to_numpy()
        n_links = np.zeros(len(node_ids), np.int64)
        roots = np.arange(len(node_ids))
        for left, right in verify(batch):
            np.add.at(n_links, node_indices[left], copies[right])
            np.add.at(n_links, node_indices[right], copies[left])
            roots = _union_roots(roots, node_indices[left], node_indices[right])
        return pa.record_batch(
            {"node": node_ids, "n_links": n_links, "root": node_ids[roots]}
        ).filter(n_links > 0)

    return stage(
        map_cells(
            seated, nodes, aggregate_links, "node bigint, n_links bigint, root bigint"
        ),
        "links",
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets using union-find with path compression, attaching the higher root to the lower."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def assign_clusters(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``class_id`` and ``kept`` to ``rows`` (``id``, ``digest``).

    ``class_id`` is the smallest id in the cluster, and the row with that id is kept. A row with no node is a singleton.
    """
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = (
        nodes.select("node", "digest", "id", "copies")
        .join(components.join(degrees, "node"), "node", "left")
        .selectExpr(
            "digest",
            "id",
            "nvl(component, node) AS component",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    members = stage(linked, "members")
    representatives = members.groupBy("component").agg(
        F.min(F.struct(F.isnull("id"), "id", "digest")).alias("leader")
    )
    clusters = lookup_join(members, representatives, "component").select(
        "digest", "n_links", "leader"
    )
    return lookup_join(rows.select("id", "digest"), clusters, "digest").selectExpr(
        "id",
        "digest",
        "nvl(n_links, 0) AS n_links",
        "nvl(leader.id, id) AS class_id",
        "leader IS NULL OR (leader.id <=> id AND leader.digest = digest) AS kept",
    )
