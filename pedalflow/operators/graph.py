"""Graph analyses of the station network: connected groups and flow rank.

Both are iterative. Each round is a join of the (small) per-station state
with the edge list, aggregated by station; a few rounds are chained lazily
and then the state is written with ``checkpoint()`` to the session's
checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.storage import checkpoint_root


def _linked(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())


def station_networks(trips: DataFrame, rounds_per_checkpoint: int = 8) -> DataFrame:
    """Connected components of stations linked by trips, labelled by their smallest id.

    Min-label propagation: each round a station takes the smallest label
    among itself and its neighbours (one join, one aggregation, reading the
    state once). After each checkpoint a pointer-jumping step replaces every
    label by its label's label, which shortens long chains.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    # Trips are scanned once, down to their distinct (start, end) pairs, a
    # table bounded by the square of the station count.
    pairs = trips.select("start_station_id", "end_station_id").distinct().checkpoint()
    ends = F.array("start_station_id", "end_station_id")
    nodes = (pairs.select(F.explode(ends).alias("id")).where(F.col("id").isNotNull()).distinct())
    e = _linked(pairs).where(F.col("start_station_id") != F.col("end_station_id"))
    edges = e.select(F.least("start_station_id", "end_station_id").alias("a"),
                     F.greatest("start_station_id", "end_station_id").alias("b")).distinct()
    adj = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
           .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
           .unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst")))).checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    changed = 1
    while changed:
        prev = labels
        for _ in range(rounds_per_checkpoint):
            labels = (adj.join(labels.withColumnRenamed("id", "dst"), "dst")
                      .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("label")))
        labels = labels.checkpoint()
        hop = labels.select(F.col("id").alias("l2"), F.col("label").alias("ll"))
        labels = (labels.join(hop, labels["label"] == hop["l2"], "left")
                  .select("id", F.least("label", F.coalesce("ll", "label")).alias("label"))).checkpoint()
        changed = (labels.join(prev.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").cast("int").alias("station_id"), F.col("label").cast("int").alias("component"),
                    "component_size"))


def station_flow_rank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      rounds_per_checkpoint: int = 5, max_rounds: int = 400) -> DataFrame:
    """PageRank over stations with trip-count edge weights; dangling mass spread evenly.

    The rank table has one row per station, so the dangling mass and the
    node count are sums over it.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    w = (_linked(trips).groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
         .agg(F.count(F.lit(1)).alias("w"))).checkpoint()
    out = w.groupBy("src").agg(F.sum("w").alias("w_out"))
    p = w.join(out, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")).checkpoint()
    nodes = (w.select(F.explode(F.array("src", "dst")).alias("id")).distinct()).checkpoint()
    everyone = Window.partitionBy()
    rank = nodes.withColumn("r", F.lit(1.0) / F.count(F.lit(1)).over(everyone)).checkpoint()
    done = 0
    while done < max_rounds:
        prev = rank
        for _ in range(rounds_per_checkpoint):
            contrib = (p.join(rank.withColumnRenamed("id", "src"), "src")
                       .groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("c")))
            nxt = (nodes.join(contrib, nodes["id"] == contrib["dst"], "left")
                   .select("id", F.coalesce("c", F.lit(0.0)).alias("c")))
            n = F.count(F.lit(1)).over(everyone)
            dangling = F.lit(1.0) - F.sum("c").over(everyone)
            rank = nxt.select("id", ((1 - damping) / n + damping * (F.col("c") + dangling / n)).alias("r"))
        rank = rank.checkpoint()
        done += rounds_per_checkpoint
        diff = (rank.join(prev.withColumnRenamed("r", "old"), "id")
                .agg(F.sum(F.abs(F.col("r") - F.col("old")))).first()[0])
        if diff is None or diff < tol:
            break
    else:
        raise RuntimeError(f"station ranks still change by {diff} after {done} rounds")
    return rank.select(F.col("id").cast("int").alias("station_id"), F.col("r").alias("rank"))
