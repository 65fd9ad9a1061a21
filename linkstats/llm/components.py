"""Connected components of a link table, by contracting it round after round."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each node's component: columns ``node`` and ``component``.

    ``links`` has two columns of node ids. Every node hooks to the linked node of lowest
    hash, or stays if its own is lower; links are renamed accordingly and those inside one
    node vanish. As hashes are random, chains are short and a few rounds suffice. Every
    round is a distributed aggregation and its hooks are checkpointed. Self-links and
    repeated links do no harm, links with a null end are ignored, and no links give no rows.
    """
    a, b = links.columns
    edges = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .where("a <> b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    roots = nodes.withColumn("root", F.col("node"))
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        rank = F.struct(F.xxhash64("b").alias("rank"), F.col("b"))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("b"))
        hooks = (ends.groupBy("a").agg(F.min(rank).alias("best"))
                 .select(F.col("a").alias("old"), F.least("best", own)["b"].alias("new")))
        hooks = materialize(hooks)
        edges = materialize(
            edges.join(hooks.withColumnsRenamed({"old": "a", "new": "a2"}), "a")
            .join(hooks.withColumnsRenamed({"old": "b", "new": "b2"}), "b")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a <> b").distinct())
        roots = (roots.join(hooks.withColumnRenamed("old", "root"), "root", "left")
                 .select("node", F.coalesce("new", "root").alias("root")))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
