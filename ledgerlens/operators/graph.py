"""Graph algorithms as DataFrame joins. An edge list has bigint columns `src` and `dst`.

Payment graphs are skewed by hub nodes, so every join on a node is salted. Loops checkpoint their
state to shared storage, which truncates lineage and lets a job survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import (
    NO_SALT,
    SALT,
    Salting,
    is_broadcastable,
    lookup,
    plan_salting,
    plan_saltings,
)
from ledgerlens.session import (
    cached,
    materialize,
    new_temp_path,
    get_shuffle_parallelism,
    num_partitions_for,
)
from ledgerlens.sources.outputs import OutputTable

DESCENTS_PER_PASS = 3
PASSES_BEFORE_LEAPS = 12
MAX_DOUBLINGS = 16
LEAPS_PER_NODE = 4
RANK_STEPS_PER_JOB = 7


def _plan_hub_salting(edges: DataFrame) -> Salting:
    if is_broadcastable(edges):
        return NO_SALT
    src_salting, dst_salting = plan_saltings(edges, ["src", "dst"]).values()
    return src_salting | dst_salting


def _join_endpoint_values(
    edges: DataFrame,
    nodes: DataFrame,
    value_col: str,
    salting: Salting,
    also_on: tuple[str, ...] = (),
) -> DataFrame:
    """Join both endpoints' `value_col` to each edge, as `src_<value_col>` and `dst_<value_col>`."""
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        lookup_df = nodes.select("node", value_col, *also_on).toDF(
            endpoint, f"{endpoint}_{value_col}", *also_on
        )
        edges = lookup(
            edges, lookup_df, endpoint, [other_endpoint], "inner", salting, also_on
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge once per endpoint, with `node` and `neighbour` columns."""
    endpoints = edges.withColumn("node", F.explode(F.array("src", "dst")))
    is_src = F.col("node") == F.col("src")
    return endpoints.withColumn(
        "neighbour", F.when(is_src, F.col("dst")).otherwise(F.col("src"))
    )


def _materialize_for_join(
    edges: DataFrame, join_keys: list[str]
) -> AbstractContextManager[DataFrame]:
    """Partition, sort and cache materialized edges so each iteration shuffles only the nodes."""
    num_partitions = num_partitions_for(edges.sparkSession, edges.count())
    return cached(
        edges.repartition(num_partitions, *join_keys).sortWithinPartitions(*join_keys)
    )


def _to_undirected(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("src"), F.greatest(
        src_col, dst_col
    ).alias("dst")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _find_local_minima(links: DataFrame, salting: Salting, seed: int) -> DataFrame:
    """Label each `node`, in column `name`, with a nearby node that has a low seeded hash.

    Each node points to its minimum-hash neighbour, even if its own hash is lower, then follows
    decreasing hashes for a few hops. The first hop gives all spokes of a hub the same label.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_neighbours = (
        _symmetrize_edges(links)
        # Spark infers this filter for only one side of the joins below. Applying it explicitly
        # lets both sides reuse the same shuffle.
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min_by("neighbour", hash_node("neighbour")).alias("name"))
    )
    ancestors = parents = min_neighbours.filter(hash_node("name") < hash_node("node"))
    # Each join key is the target of a single hop, so only hubs can cause skew.
    for _ in range(DESCENTS_PER_PASS - 1):
        ancestors = _propagate_labels(parents, ancestors, salting)
    return _propagate_labels(min_neighbours, ancestors, salting)


def _propagate_labels(
    names: DataFrame, next_labels: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Map each node's label (`name`) through `next_labels`, keeping unmatched labels unchanged."""
    joined_df = lookup(
        names, next_labels.toDF("name", "next_name"), "name", ["node"], salting=salting
    )
    return joined_df.select("node", F.coalesce("next_name", "name").alias("name"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` with a neighbour, identified by an arbitrary member.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): merge nodes with the same
    label and repeat on the contracted graph. Each iteration shrinks any graph by a constant
    factor, so even a long chain needs only O(log n) iterations.
    """
    remaining_edges = materialize(_to_undirected(edges, "src", "dst"))
    label_maps: list[DataFrame] = []
    while not label_maps or not remaining_edges.isEmpty():
        salting = _plan_hub_salting(remaining_edges)
        label_maps.append(
            materialize(
                _find_local_minima(remaining_edges, salting, seed=len(label_maps))
            )
        )
        labeled_edges = _join_endpoint_values(
            remaining_edges, label_maps[-1], "name", salting
        )
        remaining_edges = materialize(
            _to_undirected(labeled_edges, "src_name", "dst_name")
        )

    final_labels = label_maps.pop()
    for labels in reversed(label_maps):
        final_labels = _propagate_labels(labels, final_labels)
    return final_labels.toDF("node", "component")


def _filter_improving_paths(paths: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep paths that reach a new `dst` or improve its earliest known arrival time."""
    best_arrivals = arrivals.groupBy(F.col("node").alias("dst")).agg(
        F.min("at").alias("best")
    )
    is_earlier = F.col("best").isNull() | (F.col("arrives") < F.col("best"))
    return (
        paths.join(best_arrivals, "dst", "left")
        .filter(is_earlier)
        .select(paths.columns)
    )


def _select_candidate_paths(paths: DataFrame) -> DataFrame:
    """Keep up to `LEAPS_PER_NODE` paths per `src`, extendable ones first, then by arrival time."""
    paths = materialize(paths)
    last_departures = paths.groupBy(F.col("src").alias("dst")).agg(
        F.max("leaves").alias("last")
    )
    is_extendable = F.col("last") >= F.col("arrives")
    rank_window = Window.partitionBy("src").orderBy(
        is_extendable.desc(), "arrives", "dst"
    )
    return materialize(
        lookup(paths, last_departures, "dst", ["src", "leaves"])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= LEAPS_PER_NODE)
        .select(paths.columns)
    )


def _generate_shortcuts(
    hops: DataFrame, arrivals_table: OutputTable
) -> Iterator[DataFrame]:
    """Yield paths of 2, 4, 8... hops over edges that can still improve an arrival, then restart.

    These are only shortcuts, so omitting some adds iterations but never changes the result. Dead
    ends cannot be extended, so path doubling prunes a chain's side branches as the paths grow.
    """
    while True:
        paths = _select_candidate_paths(
            _filter_improving_paths(hops, arrivals_table.read()).distinct()
        )
        for _ in range(MAX_DOUBLINGS):
            first_half = paths.toDF("src", "leaves", "via", "arrives_via")
            second_half = paths.toDF("via", "leaves_via", "dst", "arrives")
            paths = _select_candidate_paths(
                lookup(first_half, second_half, "via", ["src"], "inner")
                .filter(F.col("leaves_via") >= F.col("arrives_via"))
                .select(paths.columns)
                .distinct()
            )
            yield paths
            if paths.isEmpty():
                break


def earliest_arrivals(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the earliest time `at` which each `node` is reachable from `sources` (`node`, `at`).

    An edge can be traversed only at its own timestamp `at`. Each iteration expands only the
    frontier (nodes whose time improved in the previous iteration) and appends only its own
    improvements. A slow search indicates long chains, so later iterations also use increasingly
    long shortcut paths.
    """
    hops = materialize(edges.select("src", F.col("at").alias("leaves"), "dst"))
    hops = hops.withColumn("arrives", F.col("leaves"))
    salting = plan_salting(hops, "src")
    join_keys = ["src", SALT]
    arrivals_table = OutputTable(
        edges.sparkSession, new_temp_path(edges.sparkSession, "arrivals")
    )
    shortcuts = _generate_shortcuts(hops, arrivals_table)

    def get_earliest(arrivals: DataFrame, *names: str) -> DataFrame:
        return arrivals.toDF("node", "at").groupBy("node").agg(F.min("at")).toDF(*names)

    improvements = get_earliest(sources.select("node", "at"), "node", "at")
    with _materialize_for_join(
        salting.spread(hops, "src", ["dst", "leaves"]), join_keys
    ) as salted_edges:
        for iteration in count():
            frontier = arrivals_table.append(improvements).read(
                arrivals_table.live_folders()[-1:]
            )
            if frontier.isEmpty():
                break
            paths = salted_edges.join(
                salting.replicate(frontier.toDF("src", "since"), "src"), join_keys
            )
            if iteration >= PASSES_BEFORE_LEAPS:
                shortcut_paths = next(shortcuts).join(
                    get_earliest(arrivals_table.read(), "src", "since"), "src"
                )
                paths = paths.drop(SALT).unionByName(shortcut_paths)
            candidates = paths.filter(F.col("leaves") >= F.col("since")).select(
                "dst", "arrives"
            )
            improving_paths = _filter_improving_paths(
                get_earliest(candidates, "dst", "arrives"), arrivals_table.read()
            )
            improvements = improving_paths.toDF("node", "at")
    return get_earliest(arrivals_table.read(), "node", "at")


def _restart_node_columns() -> list[Column]:
    """Return the key of the `personalized_pagerank` restart node, flagged to differ from node 0."""
    return [F.lit(0).cast("bigint").alias("src"), F.lit(True).alias("is_pool")]


def _build_rank_nodes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each `node` with its outgoing weight (`sent`), if any, and `restart` probability."""
    out_weight = F.sum(F.when(F.col("node") == F.col("src"), F.col("weight"))).cast(
        "double"
    )
    nodes = materialize(
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(out_weight.alias("sent"))
        .join(
            seeds.select("node").distinct().withColumn("seed", F.lit(1.0)),
            "node",
            "left",
        )
    )
    node_count, seed_count = nodes.agg(F.count("*"), F.count("seed")).first()
    if seed_count:
        return nodes.withColumn("restart", F.coalesce("seed", F.lit(0.0)) / seed_count)
    return nodes.withColumn("restart", F.lit(1 / max(node_count, 1)))


def _build_rank_edges(
    edges: DataFrame, nodes: DataFrame, salting: Salting, damping: float
) -> DataFrame:
    """Return edges with their transition probability (`share`) and the `leak` of `dst`.

    `leak` is the fraction of a node's rank that returns to the restart node.
    """

    def leak_fraction(out_weight_col: str) -> Column:
        return (
            F.when(F.col(out_weight_col).isNull(), 1.0)
            .otherwise(1 - damping)
            .alias("leak")
        )

    transition_prob = damping * F.col("weight").cast("double") / F.col("src_sent")
    return (
        _join_endpoint_values(edges, nodes, "sent", salting)
        .select(
            "src",
            F.lit(False).alias("is_pool"),
            "dst",
            transition_prob.alias("share"),
            leak_fraction("dst_sent"),
        )
        .union(
            nodes.filter(F.col("restart") > 0).select(
                *_restart_node_columns(), "node", "restart", leak_fraction("sent")
            )
        )
    )


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank per `node`, restarting at `seeds`, or at all nodes if none is in the graph.

    Edges must have a positive `weight`. Rank lost to damping or held by dangling nodes is collected
    in a virtual restart node (`is_pool`) with an edge to every seed. Each iteration is therefore
    one join and one sum, with no global aggregation between iterations.
    """
    spark = edges.sparkSession
    join_keys = ["src", "is_pool", SALT]
    merged_edges = materialize(
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    nodes = _build_rank_nodes(merged_edges, seeds)
    salting = _plan_hub_salting(merged_edges) | Salting(
        {0: get_shuffle_parallelism(spark)}
    )
    salted_edges = materialize(
        salting.spread(
            _build_rank_edges(merged_edges, nodes, salting, damping), "src", ["dst"]
        )
    )

    contribution = F.col("rank") * F.col("share")
    to_node = F.struct(
        F.col("dst").alias("src"),
        F.lit(False).alias("is_pool"),
        contribution.alias("rank"),
    )
    to_restart = F.struct(
        *_restart_node_columns(), (contribution * F.col("leak")).alias("rank")
    )
    ranks = spark.range(1, numPartitions=1).select(
        *_restart_node_columns(), F.lit(1.0).alias("rank")
    )
    with _materialize_for_join(salted_edges, join_keys) as salted_edges:
        # The first step only distributes the restart node's rank to the seeds.
        for steps_left in reversed(range(iterations + 1)):
            ranks = (
                salted_edges.join(salting.replicate(ranks, "src"), join_keys)
                .select(F.inline(F.array(to_node, to_restart)))
                .groupBy("src", "is_pool")
                .agg(F.sum("rank").alias("rank"))
            )
            if steps_left % RANK_STEPS_PER_JOB == 0:
                ranks = materialize(ranks)
    node_ranks = ranks.filter(~F.col("is_pool")).select(
        F.col("src").alias("node"), "rank"
    )
    return nodes.select("node").join(node_ranks, "node", "left").fillna({"rank": 0.0})


def directed_triangles(edges: DataFrame, group_col: str) -> DataFrame:
    """Find all cycles `a` -> `b` -> `c` -> `a` per `group_col`, with `a` the lowest node id.

    Edges must be distinct, with no self-loops. A cycle's `weight` is its minimum edge weight. Each
    cycle is enumerated only from its lowest-degree node, by pairing higher-degree neighbours. A
    node has at most sqrt(2 * edges) of those, which avoids a cross product of a hub's incoming
    and outgoing edges.
    """
    edges = materialize(edges)
    salting = _plan_hub_salting(edges)
    degrees = (
        _symmetrize_edges(edges)
        .groupBy(group_col, "node")
        .agg(F.count("*").alias("degree"))
    )

    def degree_key(endpoint: str) -> Column:
        return F.struct(
            F.col(f"{endpoint}_degree").alias("degree"), F.col(endpoint).alias("node")
        )

    oriented_edges = materialize(
        _join_endpoint_values(edges, degrees, "degree", salting, (group_col,))
        .filter(F.least("src_degree", "dst_degree") > 1)
        .select(
            group_col,
            "src",
            "dst",
            "weight",
            (degree_key("src") < degree_key("dst")).alias("upward"),
        )
    )
    edge_cols = [group_col, "src", "dst", "weight"]
    out_edges = (
        oriented_edges.filter("upward")
        .select(edge_cols)
        .toDF(group_col, "quietest", "src", "weight_out")
    )
    in_edges = (
        oriented_edges.filter("not upward")
        .select(edge_cols)
        .toDF(group_col, "dst", "quietest", "weight_in")
    )
    wedges = out_edges.join(in_edges, [group_col, "quietest"])
    cycles = lookup(
        wedges,
        oriented_edges,
        "src",
        ["quietest"],
        "inner",
        salting,
        (group_col, "dst"),
    )

    unrolled_cycle = F.array("quietest", "src", "dst", "quietest", "src")
    start = F.array_position(unrolled_cycle, F.least("quietest", "src", "dst")).cast(
        "int"
    )
    return cycles.select(
        group_col,
        *(
            F.element_at(unrolled_cycle, start + offset).alias(name)
            for offset, name in enumerate("abc")
        ),
        F.least("weight_out", "weight", "weight_in").alias("weight"),
    )
