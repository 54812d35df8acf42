"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the node with the lowest hash among itself and its neighbours. The graph
shrinks by a constant factor on average each time the hash is reseeded, so even a long chain converges in a
logarithmic number of passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.plans.joins import lookup_join
from cohortwise.plans.staging import stage

# One pass reduces a dense cluster to a star around its lowest-hash node. Reusing the seed lets the next collapse it.
_PASSES_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) labels for the undirected edges (``a``, ``b``).

    The label is an arbitrary node in the component. Nodes with only self-loops are omitted.
    """
    merge_maps = []
    remaining_edges = _stage_edges(edges)
    while not remaining_edges.isEmpty():
        merge_maps.append(
            _compute_merge_targets(
                remaining_edges, seed=len(merge_maps) // _PASSES_PER_ORDER
            )
        )
        remaining_edges = _stage_edges(_contract_edges(remaining_edges, merge_maps[-1]))
    if not merge_maps:
        return remaining_edges.toDF("node", "component")

    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(merge_map, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _stage_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(canonical_edges.distinct(), "edges")


def _compute_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its merge target. The result is deterministic, so task retries are safe."""
    min_hash_endpoint = F.least(
        *(
            F.expr(f"struct(xxhash64({seed}, {end}) AS draw, {end} AS id)")
            for end in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    partly_mapped = lookup_join(edges.toDF("node", "b"), targets, "node").selectExpr(
        "component AS a", "b AS node"
    )
    return lookup_join(partly_mapped, targets, "node").selectExpr("a", "component AS b")
