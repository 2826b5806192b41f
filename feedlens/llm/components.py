"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``node`` reachable from each linked one, from links (``a``, ``b``) of longs.

    Each round sends every node's label to its neighbours' roots, keeps the smallest, and
    follows labels one step further (pointer jumping), so the number of rounds grows with the
    logarithm of the longest chain. Labels are written to the checkpoint folder each round.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        a = labels.select(F.col("node").alias("a"), F.col("label").alias("label_a"))
        b = labels.select(F.col("node").alias("b"), F.col("label").alias("label_b"))
        ends = links.join(a, "a").join(b, "b").where("label_a != label_b")
        smaller = F.least("label_a", "label_b").alias("to")
        # The larger root moves below the smaller one, and with it all nodes that carry its label.
        moves = ends.groupBy(F.greatest("label_a", "label_b").alias("label")).agg(F.min(smaller).alias("to"))
        moves = moves.checkpoint()
        if moves.isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        further = moves.select(F.col("label").alias("to"), F.col("to").alias("further"))
        moves = moves.join(further, "to", "left").select("label", F.coalesce("further", "to").alias("to"))
        labels = labels.join(moves, "label", "left").select("node", F.coalesce("to", "label").alias("label")).checkpoint()
