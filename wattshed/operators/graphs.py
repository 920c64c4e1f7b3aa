"""Iterative graph algorithms over device links, with an iteration count logarithmic in the path length.

No iteration enumerates all pairs in a component or all ancestors of a node: the state is one row per node
or edge. It is checkpointed to shared storage after each iteration to truncate the lineage and survive
executor loss, and released once the next checkpoint is written. To handle skew, values sent to a
high-degree node are pre-aggregated, and values read from it go through ``lookup_join``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.operators.joins import fits_broadcast, lookup_join
from wattshed.workspace import release_materialized, materialize, materialize_measuring


def _with_known_parents(nodes: DataFrame) -> DataFrame:
    """Replace ``parent`` with ``up``, which is the parent id, or null if the parent is not in ``nodes``."""
    parent_lookup = nodes.select(F.col("id").alias("parent"), F.col("id").alias("up"))
    return lookup_join(nodes, parent_lookup, ["parent"], how="left").drop("parent")


def _with_ancestor_state(nodes: DataFrame, state: DataFrame, fits: bool) -> DataFrame:
    """Add the struct ``above``, holding the ``state`` row that each node's ``up`` points to, if any."""
    ancestors = state.select(F.col("id").alias("up"), F.struct("*").alias("above"))
    return lookup_join(nodes, ancestors, ["up"], how="left", fits=fits)


def _checkpoint_next_state(
    state: DataFrame, next_state: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``next_state`` and collect its metrics before releasing the ``state`` it depends on."""
    checkpointed, metrics = materialize_measuring(next_state, **measures)
    release_materialized(state)
    return checkpointed, metrics


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node (``id``, ``parent``). Both are null if no root is reachable.

    A node whose parent is null or unknown is a root. Each iteration doubles the distance that ``up`` spans
    (pointer jumping). Once an iteration resolves no new nodes, the remaining ones lead into cycles.
    """
    is_root = F.col("up").isNull()
    state = _with_known_parents(nodes).select(
        "id",
        F.coalesce("up", "id").alias("up"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("rooted"),
    )
    state = materialize(state)
    fits, prev_unrooted = fits_broadcast(state), None
    while True:
        next_state = _with_ancestor_state(state, state, fits).selectExpr(
            "id", "above.up", "depth + above.depth AS depth", "above.rooted"
        )
        state, metrics = _checkpoint_next_state(
            state, next_state, unrooted=F.count_if(~F.col("rooted"))
        )
        if metrics["unrooted"] in (0, prev_unrooted):
            return state.selectExpr(
                "id", "if(rooted, up, NULL) AS root", "if(rooted, depth, NULL) AS depth"
            )
        prev_unrooted = metrics["unrooted"]


def sum_below(nodes: DataFrame) -> DataFrame:
    """Compute ``count_below`` and ``amount_below`` over all descendants of each node (``id``, ``parent``, ``amount``).

    After k iterations, ``up`` is the ancestor 2^k levels above, and a node's totals cover itself and its
    descendants fewer than 2^k levels below. Propagating these totals to ``up`` doubles the depth covered. When
    the set of receiving nodes stops shrinking, it contains exactly the nodes on cycles. These have converged on
    their cycle's ``lowest`` id, and each has every other node in its component as a descendant.
    """
    state = materialize(
        _with_known_parents(nodes).selectExpr(
            "id", "amount", "up", "id AS lowest", "1L AS size", "amount AS total"
        )
    )
    fits, prev_receivers = fits_broadcast(state), None
    while True:
        messages = state.filter(F.col("up").isNotNull()).groupBy(
            F.col("up").alias("id")
        )
        messages = messages.agg(
            F.try_sum("size").alias("more_size"), F.sum("total").alias("more_total")
        )
        next_state = _with_ancestor_state(
            state, state.select("id", "up", "lowest"), fits
        ).join(messages, "id", "left")
        next_state = next_state.selectExpr(
            "id",
            "amount",
            "above.up",
            "least(lowest, above.lowest) AS lowest",
            "try_add(size, coalesce(more_size, 0)) AS size",
            "total + coalesce(more_total, 0) AS total",
            "more_total IS NOT NULL AS receives",
            "above.lowest < lowest AS relabelled",
        )
        relabelled = F.count_if(F.col("receives") & F.col("relabelled"))
        state, metrics = _checkpoint_next_state(
            state, next_state, receivers=F.count_if("receives"), relabelled=relabelled
        )
        if metrics["receivers"] in (0, prev_receivers) and not metrics["relabelled"]:
            break
        prev_receivers = metrics["receivers"]

    # Sum the children's totals, since subtracting a node's own amount could cause catastrophic cancellation.
    child_totals = state.join(nodes.select("id", "parent"), "id").groupBy(
        F.col("parent").alias("id")
    )
    child_totals = child_totals.agg(
        F.try_sum("size").alias("count_below"), F.sum("total").alias("amount_below")
    )
    tree_nodes = (
        state.filter(~F.col("receives"))
        .select("id", "amount")
        .join(child_totals, "id", "left")
    )
    tree_nodes = tree_nodes.selectExpr(
        "id",
        "amount",
        "coalesce(count_below, 0) AS count_below",
        "coalesce(amount_below, 0) AS amount_below",
    )
    return (
        tree_nodes.unionByName(_compute_cycle_sums(state, fits))
        if metrics["receivers"]
        else tree_nodes
    )


def _compute_cycle_sums(state: DataFrame, fits: bool) -> DataFrame:
    """Compute the node count and total amount of each cycle node's component, excluding the node itself.

    NaN and infinite values can't be subtracted from a sum, so they are counted separately.
    """
    amount = F.col("amount")
    finite_amount = F.when(is_finite(amount), amount).otherwise(0.0)
    non_finite_values = {"nans": math.nan, "highs": math.inf, "lows": -math.inf}
    components = (
        _with_ancestor_state(
            state.filter("up IS NOT NULL"), state.select("id", "lowest"), fits
        )
        .groupBy(F.col("above.lowest").alias("lowest"))
        .agg(
            F.count("*").alias("members"),
            F.sum(finite_amount).alias("finite_total"),
            *(
                F.count_if(amount == value).alias(name)
                for name, value in non_finite_values.items()
            ),
        )
    )
    descendant_sum = F.col("finite_total") - finite_amount
    for name, value in non_finite_values.items():
        descendant_sum += F.when(
            F.col(name) > (amount == value).cast("int"), value
        ).otherwise(0.0)
    cycle_nodes = lookup_join(
        state.filter("receives"), components, ["lowest"], fits=fits
    )
    return cycle_nodes.select(
        "id",
        "amount",
        (F.col("members") - 1).alias("count_below"),
        descendant_sum.alias("amount_below"),
    )


def connected_components(links: DataFrame, fits: bool | None = None) -> DataFrame:
    """Return each node ``id`` and its component's ``lowest`` id, given edges (``high``, ``low``) with ``high > low``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its lowest node. ``fits`` has the
    same meaning as in ``lookup_join``: pass ``False`` to disable broadcasting.
    """
    prev_checkpoints = ()
    while True:
        links = materialize(links.distinct())
        release_materialized(*prev_checkpoints)
        endpoints = links.select(
            F.inline(
                F.array(
                    _build_endpoint_struct("high", "low"),
                    _build_endpoint_struct("low", "low"),
                )
            )
        )
        neighbourhoods = endpoints.groupBy("id").agg(
            F.min("lowest").alias("lowest"), F.count("*").alias("degree")
        )
        violates_star = (F.col("lowest") < F.col("id")) & (F.col("degree") > 1)
        neighbourhoods, metrics = materialize_measuring(
            neighbourhoods, off_star=F.count_if(violates_star)
        )
        if not metrics["off_star"]:
            release_materialized(links)
            return neighbourhoods.drop("degree")

        prev_checkpoints = links, neighbourhoods
        if fits is None:
            fits = fits_broadcast(neighbourhoods)
        # Large-star: connect each node's higher neighbours to the lowest id in its neighbourhood.
        large_star = lookup_join(
            links, neighbourhoods.withColumnRenamed("id", "low"), ["low"], fits=fits
        )
        large_star = large_star.selectExpr("high", "lowest AS low")
        # Small-star: connect each node and its lower neighbours to the lowest id among them.
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = lookup_join(large_star, min_neighbours, ["high"], fits=fits)
        small_star = small_star.filter("low > lowest").selectExpr(
            "low AS high", "lowest AS low"
        )
        links = small_star.unionByName(
            min_neighbours.withColumnRenamed("lowest", "low")
        )


def _build_endpoint_struct(node_col: str, lowest: str) -> Column:
    return F.struct(F.col(node_col).alias("id"), F.col(lowest).alias("lowest"))
