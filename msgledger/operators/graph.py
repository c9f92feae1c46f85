"""Connected components of an undirected graph as alternating star contractions.

The large-star / small-star rounds of Kiveris et al. ("Connected Components in
MapReduce and Beyond", SoCC 2014) each reduce to a per-node minimum (an ordinary
aggregate) and a join back to the edges, so a very high-degree node is combined
map-side and never gathered into one task.  The rounds converge in O(log^2 n)
steps to stars whose centres are the smallest node of each component.  The
edges are written after each step, which keeps the plan short and lets a lost
executor recompute only the current step.

Spark splits a hot node's edges only where the other side of the join is not an
aggregate on that node.  So while a node has more edges than one task should take,
the minima are written before they are joined.

The rounds stop as soon as the edges form stars: no node is both the lower and
the upper end of edges, and every upper end has exactly one edge.  That test is
one aggregate per node, combined map-side, instead of comparing whole edge sets;
it also tells the largest number of edges of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgledger.operators.skew import join_per_key
from msgledger.session import WorkSets

MAX_ROUNDS = 200
HUB_EDGES = 1_000_000          # edges of one node that a single task still joins, some 20 MB


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (lo, hi) with lo < hi, without duplicates or self loops."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
            .distinct())


def _large_star(edges: DataFrame, sets: WorkSets, hubs: bool) -> DataFrame:
    sym = (edges.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
           .unionByName(edges.select(F.col("hi").alias("a"), F.col("lo").alias("b"))))
    mins = sym.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    mins = sets.store(mins) if hubs else mins
    return _canonical(sym.join(mins, "a").where(F.col("b") > F.col("a"))
                      .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame, sets: WorkSets, hubs: bool) -> DataFrame:
    """No node has more lower neighbours here than it had edges before the large star."""
    mins = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    mins = sets.store(mins) if hubs else mins
    moved = (edges.join(mins, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
             .unionByName(mins.select(F.col("hi").alias("a"), F.col("m").alias("b"))))
    return _canonical(moved)


def _shape(edges: DataFrame) -> tuple[bool, int]:
    """(whether every component is a star centred on its smallest node, the most edges of a node)."""
    ends = (edges.select(F.col("lo").alias("node"), F.lit(1).alias("as_lo"), F.lit(0).alias("as_hi"))
            .unionByName(edges.select(F.col("hi").alias("node"), F.lit(0).alias("as_lo"),
                                      F.lit(1).alias("as_hi"))))
    per_node = ends.groupBy("node").agg(F.sum("as_lo").alias("as_lo"), F.sum("as_hi").alias("as_hi"))
    unfinished = ((F.col("as_lo") > 0) & (F.col("as_hi") > 0)) | (F.col("as_hi") > 1)
    found = per_node.agg(F.count_if(unfinished), F.max(F.col("as_lo") + F.col("as_hi"))).first()
    return found[0] == 0, found[1] or 0


def connected_components(links: DataFrame, max_rounds: int = MAX_ROUNDS, hub_edges: int = HUB_EDGES) -> DataFrame:
    """(node, component, size) for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node of the component in the column's order.
    Raises if the rounds have not converged after ``max_rounds``.
    """
    # The links are computed once: the node list and the first edge set both read them.
    sets = WorkSets(links.sparkSession, "components")
    links = sets.store(links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
                       .select("a", "b"))
    nodes = (links.select(F.col("a").alias("node"))
             .unionByName(links.select(F.col("b").alias("node"))).distinct())
    edges = sets.store(_canonical(links))
    for _ in range(max_rounds):
        stars, most = _shape(edges)
        if stars:
            break
        large = sets.store(_large_star(edges, sets, most > hub_edges))
        edges = sets.store(_small_star(large, sets, most > hub_edges))
        sets.keep(links, edges)
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Stars: every non-root node has exactly one edge, to its component's root.
    root_of = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    labelled = (nodes.join(root_of, "node", "left")
                .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # One component may hold most nodes; its size is attached by broadcast.
    return join_per_key(labelled, sizes, "component", "size").select("node", "component", "size")
