"""Connected components and shortest paths for graphs of any size, shape and diameter.

Tasks process bounded batches of edges, and only the connections between batches are shuffled
again. A graph is given as edges (a, b), or as memberships: distinct (node, link) rows of strings,
such as receivers and their accounts. All members of a link are neighbours, but their pairwise
edges are never generated.
"""

from __future__ import annotations

import heapq
import logging
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from tunelens.functions.columns import alias_expressions
from tunelens.operators.joins import skew_aware_join
from tunelens.operators.ordered import with_running_sums
from tunelens.sources.workspace import (
    materialize,
    materialize_and_clean_up,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

# Maximum number of edges a task holds in memory at once.
EDGES_PER_TASK = 100_000

_REACHED_SCHEMA = "block bigint, vertex string, steps int, source string"


def connected_components(
    edges: DataFrame, *, max_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its `component`, identified by the component's smallest node."""
    labels = _contract_graph(edges, max_per_task).select("node", "label")
    components = materialize(
        labels.groupBy("label").agg(
            *alias_expressions(component="min(node)", count="count(*)")
        )
    )
    joined_df = skew_aware_join(
        labels, components, ["label"], salt_by=["node"], load=components
    )
    return joined_df.select("node", "component")


def with_components(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add a `component` column that identifies the connected component of each row's `node`."""
    labels = _select_node_vertices(
        _contract_graph(_to_bipartite_edges(memberships), EDGES_PER_TASK),
        "node",
        "label",
    )
    joined_df = skew_aware_join(df, labels, ["node"], "left", salt_by=["link"])
    return joined_df.selectExpr(
        *df.columns, "coalesce(label, 'n' || node) AS component"
    )


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, *, max_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, hops, source) for each reachable member's nearest source (smallest on ties).

    `sources` must contain distinct nodes. The graph is partitioned into blocks of neighbouring
    edges. Each block is fully searched within a task, and blocks exchange only the distances of
    shared vertices. A path therefore takes a few rounds per block crossed rather than one per hop.
    """
    spark = memberships.sparkSession
    edges = materialize_and_clean_up(
        spark,
        lambda: _assign_edge_blocks(_to_bipartite_edges(memberships), max_per_task),
    )
    vertices = edges.selectExpr(
        "label", "block", "explode(array(a, b)) AS vertex"
    ).distinct()
    source_vertices = sources.select(
        *alias_expressions(
            vertex="'n' || node", best="struct(0 AS steps, node AS source)"
        )
    )
    # For source and shared vertices, track the per-block (`known`) and global (`best`) distances.
    boundary_state = materialize(
        vertices.selectExpr("*", "count(*) OVER (PARTITION BY vertex) > 1 AS shared")
        .join(source_vertices, "vertex", "left")
        .filter("shared OR best IS NOT NULL")
        .selectExpr("*", "if(false, best, NULL) AS known")
    )
    results_dir = create_scratch_folder(spark)
    for round_no in count(1):
        frontier = boundary_state.filter("NOT best <=> known").select(
            "label", "block", "vertex", "best.*"
        )
        if frontier.isEmpty():
            break
        if round_no == 2:
            # Most components fit in one block and have already converged, so prune their edges.
            active_labels = frontier.select("label").distinct()
            remaining_edges = skew_aware_join(
                edges, active_labels, ["label"], "left_semi", salt_by=["a"]
            )
            edges = materialize(remaining_edges)
        log.info("searching blocks, round %d", round_no)
        active_edges = edges.join(
            frontier.select("block").distinct(), "block", "left_semi"
        )
        _search_blocks(active_edges, frontier).write.parquet(
            f"{results_dir}/round={round_no}"
        )
        distances = spark.read.schema(_REACHED_SCHEMA).parquet(
            f"{results_dir}/round={round_no}"
        )
        known_expr = (
            "least(known, if(steps IS NULL, NULL, struct(steps, source))) AS known"
        )
        boundary_state = materialize(
            boundary_state.filter("shared")
            .join(distances, ["block", "vertex"], "left")
            .selectExpr("label", "block", "vertex", "shared", known_expr)
            .selectExpr("*", "min(known) OVER (PARTITION BY vertex) AS best")
        )
    return (
        _select_node_vertices(
            spark.read.schema(_REACHED_SCHEMA).parquet(results_dir),
            "vertex",
            "steps",
            "source",
        )
        .groupBy("node")
        .agg(*alias_expressions(best="min(struct(steps, source))"))
        .selectExpr("node", "int(best.steps div 2) AS hops", "best.source")
    )


def _to_bipartite_edges(memberships: DataFrame) -> DataFrame:
    """Convert memberships to bipartite node-link edges, where one hop is two steps."""
    return memberships.selectExpr("'n' || node AS a", "'l' || link AS b")


def _select_node_vertices(
    df: DataFrame, vertex_col: str, *extra_cols: str
) -> DataFrame:
    nodes = df.filter(f"startswith({vertex_col}, 'n')")
    return nodes.selectExpr(f"substr({vertex_col}, 2) AS node", *extra_cols)


def _contract_graph(edges: DataFrame, max_per_task: int) -> DataFrame:
    """Return each `node` with its component `label` and a `place` that sorts neighbours together.

    In each pass, tasks contract each local component into its lowest-ranked node, where rank is a
    hash reseeded per pass. Nodes shared between tasks connect these roots to form the next, smaller
    graph. Edges are partitioned by their higher-ranked endpoint, so each pass eliminates a constant
    fraction of the nodes, even on a long chain. See Boegeholz, Brand and Todor, "In-database
    connected component analysis" (2020).
    """
    passes = []
    while not passes or not edges.isEmpty():
        rank_exprs = (
            f"xxhash64({len(passes)}, {endpoint}) AS rank_{endpoint}"
            for endpoint in "ab"
        )
        # Rebalancing splits the edges of a hot node. Sorting makes task retries deterministic.
        partitioned_edges = (
            edges.selectExpr("a", "b", *rank_exprs)
            .selectExpr("*", "greatest(rank_a, rank_b) AS owner")
            .hint("rebalance", "owner")
            .sortWithinPartitions("owner", "rank_a", "rank_b")
            .drop("owner")
        )
        node_window = "OVER (PARTITION BY node ORDER BY rank, root, place)"
        local_components = materialize(
            _find_local_components(partitioned_edges, max_per_task).selectExpr(
                "*",
                f"first(root) {node_window} AS label",
                f"row_number() {node_window} = 1 AS chosen",
            )
        )
        passes.append(
            local_components.filter("chosen").selectExpr(
                "node", "label", "array(place) AS place"
            )
        )
        edges = local_components.filter("root <> label").selectExpr(
            "root AS a", "label AS b"
        )

    # Compose labels backwards from the last, smallest pass so the large ones are joined only once.
    labels = passes.pop()
    while passes:
        parent_labels = labels.selectExpr(
            "node AS label", "label AS top", "place AS outer_place"
        )
        labels = materialize(
            skew_aware_join(
                passes.pop(), parent_labels, ["label"], "left", salt_by=["node"]
            ).selectExpr(
                "node",
                "nvl(top, label) AS label",
                "nvl(outer_place || place, place) AS place",
            )
        )
    return labels


def _find_local_components(edges: DataFrame, max_per_task: int) -> DataFrame:
    """Return each node's root, root rank and depth-first position within each batch of edges."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_components(batches):
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        while edge_batch := list(islice(rows, max_per_task)):
            ranks, neighbours, visits = {}, {}, []
            for a, b, rank_a, rank_b in edge_batch:
                ranks[a], ranks[b] = rank_a, rank_b
                neighbours.setdefault(a, []).append(b)
                neighbours.setdefault(b, []).append(a)
            for root in sorted(ranks, key=ranks.get):
                stack = [root]
                while stack:
                    if (node := stack.pop()) in neighbours:
                        stack += neighbours.pop(node)
                        visits.append((node, root, ranks[root], len(visits)))
            yield pa.record_batch(
                dict(zip(("node", "root", "rank", "place"), zip(*visits)))
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInArrow(
        label_components,
        f"node {node_type}, root {node_type}, rank bigint, place bigint",
    )


def _assign_edge_blocks(edges: DataFrame, max_per_task: int) -> DataFrame:
    """Assign each edge its component `label` and a `block` ID that groups nearby edges."""
    node_positions = _contract_graph(edges, max_per_task).withColumnRenamed("node", "a")
    labelled_edges = skew_aware_join(edges, node_positions, ["a"], salt_by=["b"])
    numbered_edges = with_running_sums(
        labelled_edges, [], ["label", "place", "a", "b"], {"edges": "1"}
    )
    return numbered_edges.selectExpr(
        "a", "b", "label", f"(edges_so_far - 1) div {max_per_task} AS block"
    )


def _search_blocks(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the minimum (steps, source) for each vertex reachable from its block's frontier."""

    def find_shortest_paths(key, block_edges, block_frontier):
        neighbours, distances = {}, []
        for a, b in zip(block_edges["a"].to_pylist(), block_edges["b"].to_pylist()):
            neighbours.setdefault(a, []).append(b)
            neighbours.setdefault(b, []).append(a)
        queue = sorted(
            zip(*(block_frontier[c].to_pylist() for c in ("steps", "source", "vertex")))
        )
        while queue:
            steps, source, vertex = heapq.heappop(queue)
            if vertex in neighbours:
                distances.append((key[0].as_py(), vertex, steps, source))
                for neighbour in neighbours.pop(vertex):
                    heapq.heappush(queue, (steps + 1, source, neighbour))
        block, vertex, steps, source = zip(*distances)
        steps = pa.array(steps, pa.int32())
        return pa.table(
            {"block": block, "vertex": vertex, "steps": steps, "source": source}
        )

    blocks = edges.select("block", "a", "b").groupBy("block")
    return blocks.cogroup(frontier.groupBy("block")).applyInArrow(
        find_shortest_paths, _REACHED_SCHEMA
    )
