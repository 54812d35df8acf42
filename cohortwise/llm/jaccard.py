"""Jaccard similarity self-join on word shingles using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

A text's MinHash signature defines one path per tree, and texts with similarity s share a path prefix of length d with
probability s^d. The tries are stored as one table sorted by path, so texts with a common prefix are contiguous rows.
A branch is searched at the minimum prefix length, which meets the target recall for every pair, unless it is *dense*:
each of its texts shares a full path with many others. Dense branches start with full paths and shorten the required
prefix until the recall estimated from the observed pairs meets the target. This way, the many easy matches in a large
cluster never reduce recall for texts outside it. Only then are the texts read again to verify the candidates against
their full shingle sets.

Counting the links among n near duplicates takes O(n^2) comparisons, but clustering them takes about n. When link counts
are not needed, each text in a skewed branch is therefore first verified against one representative text (the hub). All
branches are then searched at the minimum prefix length, skipping only pairs already known to be in the same cluster
and texts with too many unique shingles to reach the threshold with any other text in the branch.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm import linking, ragged, workers
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.staging import stage
from cohortwise.schemas import to_ddl

# Levels per tree. Each level is one byte of a MinHash, so a path fits in a long and prefixes are bit shifts.
DEPTH = 8
# Blocks are sized by shingle count. This minimum weight per text also bounds the number of texts in a block.
_MIN_WEIGHT = 1024
# The recall estimate assumes this many extra links exactly at the threshold, where they are hardest to find.
_UNSEEN_LINKS = 3
# Drop a candidate before verification if the probability of a true link matching so few hashes is below this.
_PREFILTER_MISS_PROBABILITY = 1e-7
# Texts to verify are prefiltered by a short hash before the shuffle. The hash range bounds the broadcast size.
_PREFILTER_CELLS = 2**22


class LSHForest:
    """The forest's hash functions and the executor-side signature, screening and verification steps."""

    def __init__(
        self, threshold: float, words: int, trees: int, recall: float, seed: int
    ):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and recall between 0 and 1"
            )
        self.threshold = threshold
        self._words = words
        self._trees = trees
        self._recall = recall
        self._size = trees * DEPTH
        self._multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=self._size, dtype=np.uint32
            )
            | 1
        )
        self._least_agreement = _binomial_quantile(
            self._size, threshold, _PREFILTER_MISS_PROBABILITY
        )
        valid_depths = [
            depth
            for depth in range(1, DEPTH + 1)
            if self._match_chance(threshold, depth) >= recall
        ]
        if not valid_depths:
            raise ValueError(
                f"{trees} trees cannot reach a recall of {recall} at a threshold of {threshold}"
            )
        # This depth meets the target recall for any data, so shorter prefixes are never searched.
        self.root_depth = max(valid_depths)

    def sufficient_depth(self, agreements: dict[int, int], depth: int) -> int:
        """Estimate the longest prefix that meets the target recall from the pairs matched at ``depth``.

        ``agreements`` is a histogram of those pairs by number of matching hashes. A pair observed with
        probability p is weighted by 1 / p (inverse probability weighting).
        """
        observed = [
            (matches / self._size, n)
            for matches, n in agreements.items()
            if matches / self._size >= self.threshold
        ]
        similarities, counts = np.array(
            [*sorted(observed), (self.threshold, _UNSEEN_LINKS)]
        ).T
        estimated_links = counts / self._match_chance(similarities, depth)
        while depth > self.root_depth:
            if (
                np.average(
                    self._match_chance(similarities, depth), weights=estimated_links
                )
                >= self._recall
            ):
                break
            depth -= 1
        return depth

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles``, ``paths`` and ``roots`` (64-bit hashes of the shortest prefixes)."""
        shingles, offsets = self._shingles(texts)
        values = (shingles >> 32).astype(np.uint32) | 1
        has_shingles = np.diff(offsets) > 0
        minhashes = np.zeros((len(texts), self._size), np.uint64)
        starts = offsets[:-1][has_shingles]
        minhashes[has_shingles] = np.stack(
            [
                np.minimum.reduceat(values * factor, starts)
                for factor in self._multipliers
            ],
            1,
        )
        level_hashes = ragged.mix64(minhashes).reshape(len(texts), self._trees, DEPTH)

        roots = np.arange(self._trees, dtype=np.uint64)
        for level in range(self.root_depth):
            roots = roots * ragged.GOLDEN_GAMMA + level_hashes[:, :, level]
        paths = level_hashes.astype(np.uint8).view(">i8").astype(np.int64)
        list_offsets = np.arange(len(texts) + 1) * self._trees
        lists = [
            ragged.to_lists(keys.ravel().view(np.int64), list_offsets)
            for keys in (paths, roots)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), *lists], ["n_shingles", "paths", "roots"]
        )

    def screen(self, batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
        """Return the cell assignments with a candidate. The first row holds the batch's ``agreements`` histogram."""
        has_candidate = np.zeros(len(batch), bool)
        histogram = np.zeros(self._size + 1, np.int64)
        for left, right in self._candidates(batch, depth):
            has_candidate[left] = has_candidate[right] = True
            histogram += np.bincount(
                self._agreements(batch, left, right), minlength=len(histogram)
            )
        assignments = batch.select(list(linking.ASSIGNMENT_SCHEMA)).filter(
            has_candidate
        )
        offsets = np.minimum(np.arange(len(assignments) + 1), 1) * len(histogram)
        return assignments.append_column(
            "agreements", ragged.to_lists(histogram, offsets)
        )

    def verify(self, batch: pa.RecordBatch, depth: int) -> Iterator[linking.Pairs]:
        """Yield the candidate pairs whose exact Jaccard similarity meets the threshold."""
        texts = batch["text"].dictionary_encode()
        shingles, offsets = self._shingles(texts.dictionary)
        vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        text_sets = [np.unique(ids) for ids in np.split(shingle_ids, offsets[1:-1])]
        row_sets = [text_sets[text_index] for text_index in texts.indices.to_numpy()]
        sizes = np.fromiter(map(len, row_sets), np.int64)
        in_left_set = np.zeros(len(vocabulary), bool)

        for left, right in self._candidates(batch, depth):
            intersection_sizes = np.zeros(len(left), np.int64)
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
            ):
                left_set, right_rows = row_sets[left[start]], right[start:stop]
                in_left_set[left_set] = True
                hits = in_left_set[
                    np.concatenate([row_sets[row] for row in right_rows.tolist()])
                ]
                intersection_sizes[start:stop] = ragged.segment_sums(
                    hits, ragged.lengths_to_offsets(sizes[right_rows])
                )
                in_left_set[left_set] = False
            is_link = (
                intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
                >= self.threshold
            )
            yield left[is_link], right[is_link]

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingles of each text."""
        shingles, offsets = self._shingles(texts)
        sets = [
            np.unique(hashes)
            for hashes in np.split(shingles.view(np.int64), offsets[1:-1])
        ]
        return ragged.to_lists(
            np.concatenate(sets),
            ragged.lengths_to_offsets([len(hashes) for hashes in sets]),
        )

    def _shingles(self, texts: pa.Array) -> ragged.Ragged:
        return ragged.hash_windows(*ragged.hash_words(texts), self._words)

    def _match_chance(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        return 1 - (1 - similarity**depth) ** self._trees

    def _paths(self, batch: pa.RecordBatch) -> np.ndarray:
        return batch["paths"].flatten().to_numpy().reshape(len(batch), self._trees)

    def _agreements(
        self, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        hashes = self._paths(batch).view(np.uint8)
        return np.bitwise_count((hashes[left] == hashes[right]).view(np.uint64)).sum(
            axis=1, dtype=np.int64
        )

    def _candidates(self, batch: pa.RecordBatch, depth: int) -> Iterator[linking.Pairs]:
        """Yield the pairs that pass the signature prefilter, each only in the first tree where its prefixes match."""
        roots = batch["roots"].flatten().to_numpy().reshape(len(batch), self._trees)
        dense_trees, offsets = ragged.from_lists(batch["dense_trees"])
        prefixes = roots.copy()
        dense_indices = (ragged.segment_ids(offsets), dense_trees)
        prefixes[dense_indices] ^= self._paths(batch)[dense_indices] >> 8 * (
            DEPTH - depth
        )
        for left, right in linking.iter_candidate_pairs(batch):
            is_candidate = self._agreements(batch, left, right) >= self._least_agreement
            yield linking.deduplicate_candidate_pairs(
                batch, prefixes, left[is_candidate], right[is_candidate]
            )


def _binomial_quantile(
    trials: int, success_probability: float, tail_probability: float
) -> int:
    """Return the largest k such that P(X < k) is at most ``tail_probability`` for a binomial X."""
    pmf = np.ones(1)
    for _ in range(trials):
        pmf = np.convolve(pmf, [1 - success_probability, success_probability])
    return int(np.searchsorted(np.cumsum(pmf), tail_probability, side="right"))


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.999995,
    trees: int = 32,
    block_shingles: int = 400_000,
    seed: int = 0,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) by linking pairs with shingle Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``class_id`` (the smallest id in the connected component), ``n_links`` (the number of other rows
    linked directly), ``kept`` (whether the row represents its cluster) and ``text_digest`` for each row; other columns
    are ignored. A shingle is ``words`` consecutive lowercased words, compared by a 64-bit hash. No link is below the
    threshold, about ``recall`` of all links are found, and exact duplicates always are. Outside large groups of near
    duplicates, that probability holds for each individual link. A task compares two blocks of about ``block_shingles``
    shingles at a time. If ``count_links`` is false, ``n_links`` is omitted and large duplicate groups are not compared
    pairwise.

    A text shorter than ``words`` words is a single shingle. Null or blank texts have no shingles and are never linked.
    Repeated rows are treated as exact duplicates. Rows with a null id are linked normally, but ``class_id`` is null only
    if no member has an id. Empty input returns no rows.
    """
    forest = LSHForest(threshold, words, trees, recall, seed)
    output_schema = "n_shingles bigint, paths array<bigint>, roots array<bigint>"
    signature = workers.apply_model(
        docs.sparkSession, forest.sign, workers.sanitized_text(), output_schema
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("id"),
        _text_digest().alias("digest"),
        "text",
    )
    fields = [signature[name].alias(name) for name in ("n_shingles", "paths", "roots")]
    doc_signatures = stage(rows.select("id", "digest", *fields), "signatures")
    nodes = linking.deduplicate_by_digest(doc_signatures.filter("n_shingles > 0"))

    if count_links:
        tries, has_dense = _mark_dense_branches(
            _build_tries(nodes), max(block_shingles // _MIN_WEIGHT, 1)
        )
        tries = tries.withColumn("is_settled", F.lit(False))
        hub_links = None
    else:
        tries, hub_links = _resolve_skewed_branches(
            forest, _build_tries(nodes), nodes, rows, block_shingles
        )
        tries = tries.withColumn("is_dense", F.lit(False))
        has_dense = False
    members = tries.groupBy("node").agg(
        F.collect_list(F.when(F.col("is_dense"), F.col("table"))).alias("dense_trees")
    )
    member_nodes = stage(nodes.join(members, "node"), "trie-members")
    signatures = member_nodes.select("node", "paths", "roots", "dense_trees")
    max_depth = DEPTH if has_dense else forest.root_depth
    candidates, depth = _shorten_prefixes(
        forest, tries, signatures, max_depth, block_shingles
    )
    candidate_nodes = member_nodes.join(candidates.select("node").distinct(), "node")
    links = linking.find_links(
        candidates,
        _join_texts(candidate_nodes, rows),
        lambda batch: forest.verify(batch, depth),
    )
    clusters = linking.assign_clusters(
        doc_signatures, nodes, links if hub_links is None else links.union(hub_links)
    ).selectExpr(
        "id AS doc_id",
        "class_id",
        "n_links",
        "kept",
        "lower(hex(digest)) AS text_digest",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each cluster found by :func:`cluster_near_duplicates`.

    Rows with the same id and text are deduplicated to a single row.
    """
    clusters = cluster_near_duplicates(docs, count_links=False, **options)
    duplicate_keys = clusters.filter("NOT kept").select(
        F.struct("doc_id", F.unhex("text_digest").alias("digest")).alias("key")
    )
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), _text_digest().alias("digest")
    )
    return (
        docs.select(key.alias("key"), F.struct("*").alias("row"))
        .withColumn(
            "repeat", F.row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .filter("repeat = 1")
        .join(duplicate_keys.distinct(), "key", "left_anti")
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _build_tries(nodes: DataFrame) -> DataFrame:
    """Build the sorted tries, dropping branches that contain only one text even at the shortest prefix."""
    entries = nodes.selectExpr(
        "node",
        f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight",
        "paths",
        "posexplode(roots) AS (table, root)",
    ).selectExpr("table", "root", "paths[table] AS path", "node", "weight")
    shared_roots = entries.groupBy("root").count().filter("count > 1").select("root")
    branches = lookup_join(entries, shared_roots, "root", how="left_semi")
    return stage(branches.sortWithinPartitions("table", "root", "path"), "tries")


def _mark_dense_branches(
    tries: DataFrame, min_neighbors: int
) -> tuple[DataFrame, bool]:
    """Return the tries with an ``is_dense`` column, and whether any branch is dense.

    A branch is dense if each of its texts shares a full path, in some tree, with at least ``min_neighbors`` others.
    """
    dense_leaves = stage(
        tries.groupBy("root", "path")
        .count()
        .filter(F.col("count") > min_neighbors)
        .drop("count"),
        "crowded-leaves",
    )
    if dense_leaves.isEmpty():
        return tries.withColumn("is_dense", F.lit(False)), False
    dense_nodes = lookup_join(
        tries, dense_leaves, "root", "path", how="left_semi"
    ).select("node", F.lit(True).alias("in_crowd"))
    per_branch = lookup_join(tries, dense_nodes.distinct(), "node").groupBy("root")
    dense_roots = stage(
        per_branch.agg(F.every(F.isnotnull("in_crowd")).alias("is_dense")).filter(
            "is_dense"
        ),
        "dense-roots",
    )
    return (
        lookup_join(tries, dense_roots, "root").fillna({"is_dense": False}),
        not dense_roots.isEmpty(),
    )


def _resolve_skewed_branches(
    forest: LSHForest,
    tries: DataFrame,
    nodes: DataFrame,
    rows: DataFrame,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the trie entries left to search, with ``is_settled``, and the hub links (None if no branch is skewed)."""
    skewed_members = linking.heavy_members(
        tries.selectExpr("table", "root AS bucket", "node", "weight"), block_shingles
    )
    if skewed_members.isEmpty():
        return tries.withColumn("is_settled", F.lit(False)), None
    skewed_nodes = nodes.join(
        skewed_members.select("node").distinct(), "node"
    ).withColumn("dense_trees", F.array().cast("array<int>"))
    texts = stage(_join_texts(skewed_nodes, rows), "heavy-texts")
    assignments = linking.assign_hub_cells(skewed_members, block_shingles)
    links = linking.find_links(
        assignments, texts, lambda batch: forest.verify(batch, forest.root_depth)
    )

    join_keys = ("table", "root", "node")
    settled = (
        linking.settled_members(skewed_members, links)
        .toDF(*join_keys)
        .withColumn("is_settled", F.lit(True))
    )
    matchable = lookup_join(
        tries,
        _find_unmatchable_nodes(forest, skewed_members, texts).toDF(*join_keys),
        *join_keys,
        how="left_anti",
    )
    return (
        lookup_join(matchable, settled, *join_keys).fillna({"is_settled": False}),
        links,
    )


def _find_unmatchable_nodes(
    forest: LSHForest, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Stage (``table``, ``bucket``, ``node``) for texts with too many unique shingles to match within their bucket.

    The upper bound on similarity assumes that every shingle a text shares with any of the other ``texts`` is also in
    the smallest text of its bucket.
    """
    shingles = workers.apply_model(
        texts.sparkSession, forest.shingle_sets, F.col("text"), "array<bigint>"
    )
    node_shingles = stage(
        texts.select("node", F.explode_outer(shingles).alias("shingle")),
        "heavy-shingles",
    )
    doc_frequencies = node_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        doc_frequencies.filter("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    sizes = stage(
        node_shingles.groupBy("node")
        .agg(F.count("*").alias("size"))
        .join(unique_counts, "node", "left"),
        "set-sizes",
    )
    member_sizes = lookup_join(
        members,
        sizes.selectExpr("node", "size", "size - nvl(own, 0) AS shared"),
        "node",
    )
    min_sizes = member_sizes.groupBy("table", "bucket").agg(
        F.min("size").alias("smallest")
    )
    max_similarity = F.expr("shared / (size + greatest(smallest, shared) - shared)")
    unmatchable = lookup_join(member_sizes, min_sizes, "table", "bucket").filter(
        max_similarity < forest.threshold
    )
    return stage(unmatchable.select("table", "bucket", "node"), "loners")


def _shorten_prefixes(
    forest: LSHForest,
    tries: DataFrame,
    signatures: DataFrame,
    max_depth: int,
    block_shingles: int,
) -> tuple[DataFrame, int]:
    """Return the cell assignments with a candidate, and the longest dense-branch prefix that meets the target recall."""

    def find_candidates(depth: int) -> DataFrame:
        path_prefix = F.when(
            F.col("is_dense"), F.shiftright("path", 8 * (DEPTH - depth))
        ).otherwise(0)
        bucket_key = F.col("root").bitwiseXOR(path_prefix)
        members = tries.select(
            "table", bucket_key.alias("bucket"), "node", "weight", "is_settled"
        )
        assignments = linking.seats(members, block_shingles)
        output_schema = to_ddl(
            {**linking.ASSIGNMENT_SCHEMA, "agreements": "array<bigint>"}
        )
        return stage(
            linking.map_cells(
                assignments,
                signatures,
                lambda batch: forest.screen(batch, depth),
                output_schema,
            ),
            "seats",
        )

    depth = max_depth
    while True:
        candidates = find_candidates(depth)
        agreements = (
            candidates.select(F.posexplode("agreements"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        next_depth = forest.sufficient_depth(dict(agreements), depth)
        if next_depth == depth:
            return candidates.drop("agreements"), depth
        depth = next_depth


def _join_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each node to the text of its lowest-id row. The id in the join key avoids skew from large duplicate groups."""
    key = F.struct("id", "digest").alias("key")
    keyed_nodes = stage(
        nodes.select("node", "copies", "paths", "roots", "dense_trees", key), "wanted"
    )
    texts = rows.select(key, workers.sanitized_text().alias("text"))
    key_hash = F.pmod(F.xxhash64("key"), F.lit(_PREFILTER_CELLS)).alias("cell")
    prefiltered = texts.select("*", key_hash).join(
        F.broadcast(keyed_nodes.select(key_hash).distinct()), "cell", "left_semi"
    )
    matched = lookup_join(
        prefiltered, keyed_nodes.select("key", "node"), "key", how="inner"
    )
    return keyed_nodes.drop("key").join(
        matched.groupBy("node").agg(F.first("text").alias("text")), "node"
    )
