"""The route network: cities linked by trips.

Both algorithms iterate joins over DataFrames until nothing changes; each
round is a few distributed joins and aggregates, and the state is
checkpointed to the cluster's checkpoint folder so lineage stays one round
deep.  Components take a number of rounds logarithmic in the number of
cities; breadth-first reachability takes one round per hop from its source.
Only a one-number convergence count reaches the driver per round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir


def route_edges(trips: DataFrame, directed: bool = True) -> DataFrame:
    """Distinct city links ``(src, dst)`` of trips naming both cities.

    Reduced to distinct pairs first: the network has one row per route,
    however many trips fly it.
    """
    e = trips.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull()).select(
        F.col("origin_city").alias("src"), F.col("destination_city").alias("dst")
    )
    if not directed:
        e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return e.distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the smallest vertex of its neighbourhood.

    ``e`` holds each undirected link once per direction.  The neighbourhood
    minimum is an aggregate (combined map-side), so a vertex with a great
    many neighbours never gathers them in one task.
    """
    low = e.groupBy(F.col("src").alias("_u")).agg(F.min("dst").alias("_m"))
    return (
        e.join(low, e["src"] == low["_u"])
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least(F.col("_m"), F.col("src")).alias("dst"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of those neighbours.

    Each link is taken from its larger end; the output holds each link once
    per direction again, ready for the next large star.
    """
    down = e.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("_u"), F.least("src", "dst").alias("_v")
    )
    low = down.groupBy("_u").agg(F.min("_v").alias("_m"))
    joined = down.join(low, "_u")
    links = joined.select(F.col("_v").alias("a"), F.col("_m").alias("b")).unionByName(
        low.select(F.col("_u").alias("a"), F.col("_m").alias("b"))
    ).where(F.col("a") != F.col("b"))
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for an undirected edge list; component is the smallest vertex.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014): each round hangs vertices
    closer to their component's smallest vertex, and the links converge to
    one star per component in a number of rounds logarithmic in the number
    of vertices, whatever the network's diameter.  Every step is an
    aggregate and a join; the links are checkpointed each round.  The loop
    stops when every vertex that has a parent has exactly one, and no parent
    has a parent of its own; one count per round reaches the driver.
    """
    checkpoint_dir(edges.sparkSession)
    base = edges.select("src", "dst")
    vertices = (
        base.select(F.col("src").alias("vertex")).unionByName(base.select(F.col("dst").alias("vertex"))).distinct()
    ).checkpoint()
    links = base.where(F.col("src") != F.col("dst"))
    e = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    while True:
        e = _small_star(_large_star(e).distinct()).distinct().checkpoint()
        up = e.where(F.col("src") > F.col("dst"))
        parents = up.groupBy(F.col("src").alias("_child")).agg(F.count(F.lit(1)).alias("_n"))
        unsettled = parents.where(F.col("_n") > 1).select("_child").unionByName(
            up.join(parents, up["dst"] == parents["_child"], "left_semi").select(F.col("dst").alias("_child"))
        )
        if unsettled.limit(1).count() == 0:
            break
    roots = e.where(F.col("src") > F.col("dst")).select(F.col("src").alias("_v"), F.col("dst").alias("_root"))
    return vertices.join(roots, vertices["vertex"] == roots["_v"], "left").select(
        "vertex", F.coalesce(F.col("_root"), F.col("vertex")).alias("component")
    )


def city_network_components(trips: DataFrame) -> DataFrame:
    """Every linked city with its component (smallest city text) and the component's size."""
    comps = connected_components(route_edges(trips, directed=False))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("vertex").alias("city"), "component", "component_size")


def busiest_origin(trips: DataFrame) -> str | None:
    """The origin city on the most trip rows, ties to the smallest text (one value to the driver)."""
    top = (
        trips.where(F.col("origin_city").isNotNull())
        .groupBy("origin_city")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("origin_city").asc())
        .limit(1)
        .collect()
    )
    return top[0]["origin_city"] if top else None


def reachability_hops(edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed edges from ``source`` to each reachable vertex (breadth-first)."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select("src", "dst").checkpoint()
    reached = spark.createDataFrame([(source, 0)], "city string, hops int")
    frontier = reached.select("city")
    for hop in count(1):
        nxt = (
            frontier.join(e, frontier["city"] == e["src"])
            .select(F.col("dst").alias("city"))
            .distinct()
            .join(reached, "city", "left_anti")
            .checkpoint()
        )
        if nxt.count() == 0:
            break
        reached = reached.unionByName(nxt.select("city", F.lit(hop).alias("hops"))).checkpoint()
        frontier = nxt
    return reached


def hub_reachability_hops(trips: DataFrame) -> DataFrame:
    """Fewest trip legs from the busiest departure city to every city it reaches."""
    hub = busiest_origin(trips)
    spark = trips.sparkSession
    if hub is None:
        return spark.createDataFrame([], "city string, hops int")
    return reachability_hops(route_edges(trips, directed=True), hub)
