"""Connected components of a link table, by alternating large-star and small-star steps.

Each step groups and joins the links and is checkpointed; nothing but counts reaches the driver.
A node with very many links is one unique row on one side of the join, so adaptive execution
can split the other side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.operators.materialize import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    linked = both.where("other > node").join(least, "node")
    return linked.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node: node, component.

    `links` has two columns of one type; links of a node with itself, repeated links and links
    with a null end have no effect. The smallest node of a component is listed too."""
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")
