"""Connected components of links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.session import written


def components(links: DataFrame) -> DataFrame:
    """For links with columns a and b: the least node of the component of each linked node, as node and root.

    In each round every node moves to its least neighbour if that is less than itself, and links
    move with their ends.  Links within one node vanish, so few rounds are left for long chains
    too, as long as the order of nodes has nothing to do with the links: use hashes, or structs
    that begin with one.  Nothing but the number of remaining links reaches the driver.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links = written(links, "links")
    roots = written(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node")), "roots")
    while links.count():
        # b's least neighbour may itself move, so each step is taken twice.
        step = links.groupBy(F.col("b").alias("from")).agg(F.min("a").alias("to"))
        again = step.select(F.col("from").alias("to"), F.col("to").alias("last"))
        step = written(step.join(again, "to", "left").select("from", F.coalesce("last", "to").alias("to")), "steps")
        roots = written(roots.join(step, roots["root"] == step["from"], "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        one = links.join(step, links["a"] == step["from"], "left").select(F.coalesce("to", "a").alias("a"), "b")
        two = one.join(step, one["b"] == step["from"], "left").select("a", F.coalesce("to", "b").alias("b"))
        links = written(two.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    return roots
