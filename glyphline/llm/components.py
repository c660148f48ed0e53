"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node``, ``component``, for every node of an edge ``(a, b)``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller ones and itself. The
    table never grows, and the number of rounds rises with the logarithm of the
    graph's size. Each round starts from saved edges. Edges with a NULL end and
    loops are no edges.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "edges")
    state = None
    while True:
        # Larger neighbours of u go to the least of u and its neighbours.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        # Smaller neighbours of u, and u itself, go to the least of them.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                      .union(least).distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
