"""The route network: airport codes as nodes, observed origin-destination pairs as
edges weighted by distinct flights.

The graph has one node per airport code and one edge per route, both bounded by the
set of airports rather than by the number of reports. The iterative algorithms run
as DataFrame joins and aggregations; the plan is checkpointed every few iterations
to cut the lineage, and convergence is tested with one small action per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.functions.geo import haversine_km
from aerolake.session import shared_dir


def route_edges(clean: DataFrame) -> DataFrame:
    """src, dst, weight: distinct flight ids per observed (origin, destination)."""
    return clean.groupBy(
        F.col("origin_airport_iata").alias("src"), F.col("destination_airport_iata").alias("dst")
    ).agg(F.count_distinct("id").alias("weight"))


def route_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, check_every: int = 10
) -> DataFrame:
    """Weighted PageRank: rank flows along out-edges in proportion to weight, nodes
    without out-edges spread theirs over all nodes, teleport is uniform. Iterates
    from uniform ranks until the L1 change of one step is below ``tol``.

    Each step reads the previous ranks once: every node also sends 0 to itself (so
    it survives the aggregation) and a node without out-edges sends its whole rank to
    a null destination, whose total is the dangling mass shared by all nodes."""
    spark = edges.sparkSession
    shared_dir(spark)
    edges = edges.checkpoint()
    nodes = route_nodes(edges).checkpoint()
    n = float(nodes.count())
    if n == 0:
        return spark.createDataFrame([], "iata string, rank double")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
    dangling = nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti")
    flows = (
        links.unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p")))
        .unionByName(dangling.select(F.col("node").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(1.0).alias("p")))
        .checkpoint()
    )
    everything = Window.partitionBy(F.lit(0))

    def step(ranks: DataFrame) -> DataFrame:
        inflow = flows.join(ranks, flows["src"] == ranks["node"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        mass = F.sum(F.when(F.col("dst").isNull(), F.col("inflow")).otherwise(F.lit(0.0))).over(everything)
        return inflow.select(
            F.col("dst").alias("node"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("inflow") + mass / F.lit(n))).alias("rank"),
        ).where(F.col("node").isNotNull())

    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    while True:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        previous = ranks.checkpoint()
        ranks = step(previous).checkpoint()
        change = (
            ranks.join(previous.withColumnRenamed("rank", "old"), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
            .first()[0]
        )
        if change is None or change < tol:
            break
    return ranks.select(F.col("node").alias("iata"), "rank")


def connected_components(edges: DataFrame, check_every: int = 4) -> DataFrame:
    """Undirected components labelled by their smallest node (binary order), by
    repeated min-label propagation over edges in both directions. Self-loops carry
    each node's own label, so a step reads the previous labels once."""
    spark = edges.sparkSession
    shared_dir(spark)
    pairs = edges.select("src", "dst")
    nodes = route_nodes(edges)
    both = (
        pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .union(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()

    def step(current: DataFrame) -> DataFrame:
        return both.join(current, both["src"] == current["node"]).groupBy(F.col("dst").alias("node")).agg(
            F.min("label").alias("label")
        )

    while True:
        previous = labels
        for _ in range(check_every):
            labels = step(labels)
        labels = labels.checkpoint()
        changed = labels.join(previous.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("iata"), F.col("label").alias("component"), "size")


def route_lengths(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Great-circle length of every flown leg between two different known airports."""
    legs = clean.select(F.col("origin_airport_iata").alias("src"), F.col("destination_airport_iata").alias("dst")).distinct()
    known = airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())

    def place(end: str) -> DataFrame:
        return known.select(F.col("iata").alias(end), F.col("latitude").alias(f"{end}_lat"), F.col("longitude").alias(f"{end}_lon"))

    return legs.where("src != dst").join(place("src"), "src").join(place("dst"), "dst").select(
        "src", "dst", haversine_km("src_lat", "src_lon", "dst_lat", "dst_lon").alias("km")
    )


def shortest_routes(legs: DataFrame) -> DataFrame:
    """The shortest connection between any two airports, with the stops on the way.

    ``legs`` holds ``src``, ``dst`` and ``km``. A direct leg is never longer than a detour, so
    only pairs without one are searched. Each round makes the connections that became
    shorter in the last one longer by a leg, until none improves; most pairs need few legs.
    Size is bounded by pairs of airports, whatever the number of flights."""
    shared_dir(legs.sparkSession)
    legs = legs.checkpoint()
    found = legs.select("src", "dst", "km", F.array().cast("array<string>").alias("stops"))
    direct = legs.select("src", "dst")
    onward = legs.select(F.col("src").alias("dst"), F.col("dst").alias("next"), F.col("km").alias("more"))
    latest = found
    while True:
        longer = latest.join(onward, "dst").where("src != next").select(
            "src", F.col("next").alias("dst"), F.struct((F.col("km") + F.col("more")).alias("km"), F.array_append("stops", F.col("dst")).alias("stops")).alias("way")
        )
        best = longer.groupBy("src", "dst").agg(F.min("way").alias("way")).join(direct, ["src", "dst"], "left_anti")
        before = found.select("src", "dst", F.col("km").alias("known_km"))
        # Equal lengths that were summed in another order are no improvement.
        shorter = F.col("known_km").isNull() | (F.col("way.km") < F.col("known_km") * (1 - 1e-12))
        latest = best.join(before, ["src", "dst"], "left").where(shorter).select("src", "dst", "way.*").checkpoint()
        if latest.isEmpty():
            break
        found = found.join(latest, ["src", "dst"], "left_anti").unionByName(latest).checkpoint()
    return found.select(F.col("src").alias("origin_iata"), F.col("dst").alias("destination_iata"), F.col("km").alias("distance_km"), "stops")


def busiest_departure_node(edges: DataFrame, clean: DataFrame):
    """Column holding the code with the most distinct departing flights (ties:
    smallest code), as a scalar subquery."""
    departures = clean.groupBy(F.col("origin_airport_iata").alias("node")).agg(F.count_distinct("id").alias("n"))
    return departures.agg(F.min_by("node", F.struct(-F.col("n"), F.col("node")))).scalar()


def min_hops_from_hub(edges: DataFrame, clean: DataFrame) -> DataFrame:
    """Fewest directed route legs from the hub to each reachable code, by
    breadth-first expansion of a frontier, one join per level."""
    spark = edges.sparkSession
    shared_dir(spark)
    links = edges.select("src", "dst").distinct().checkpoint()
    hub = busiest_departure_node(edges, clean)
    reached = spark.range(1).select(hub.alias("iata"), F.lit(0).alias("hops")).where(F.col("iata").isNotNull()).checkpoint()
    frontier = reached
    level = 0
    while True:
        level += 1
        nxt = (
            links.join(frontier.select(F.col("iata").alias("src")), "src")
            .select(F.col("dst").alias("iata"))
            .distinct()
            .join(reached, "iata", "left_anti")
            .select("iata", F.lit(level).alias("hops"))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    hub_col = busiest_departure_node(edges, clean)
    return reached.select("iata", hub_col.alias("hub"), F.col("hops").cast("int").alias("hops"))
