"""Connected components of a graph stored as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.llm.frames import stored
from halfhourly.operators.lookup import salted_lookup


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``parent``, the root (smallest node) of its component.

    ``edges`` has the same two columns, with ``node > parent``. Each iteration hooks every node to
    its smallest neighbour and halves path lengths by pointer jumping, until every component is a
    star. Parents become skewed join keys as they accumulate edges, so the lookup is salted and no
    component has to fit in a single task.
    """
    while True:
        edges = stored(edges.select("node", "parent").distinct(), "edges")
        nodes = stored(_summarise_neighbours(edges), "nodes")
        if nodes.where("n_parents > 1 OR (n_parents > 0 AND n_children > 0)").isEmpty():
            return edges
        non_roots = nodes.where("n_parents > 0")
        grandparents = non_roots.where("n_children > 0").selectExpr(
            "node AS parent", "hook AS jump"
        )
        counts = nodes.selectExpr("node AS parent", "n_children AS n_rows")
        joined = salted_lookup(
            edges, grandparents, "parent", rows_per_share=500, counts=counts
        )
        ancestor = F.coalesce("jump", "parent")
        updated_edges = joined.join(non_roots, "node").select(
            F.explode(F.array("node", F.greatest("hook", ancestor))).alias("node"),
            F.least("hook", ancestor).alias("parent"),
        )
        edges = updated_edges.where("node != parent")


def _summarise_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's parent and child counts, and its smallest parent as ``hook``."""
    endpoints = edges.union(edges.selectExpr("parent AS node", "NULL AS parent"))
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("hook"),
        F.count("parent").alias("n_parents"),
        F.count_if(F.isnull("parent")).alias("n_children"),
    )
