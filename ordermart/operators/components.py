"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.values import explode_rows
from ordermart.operators.joins import lookup_join
from ordermart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, identified by a representative node.

    Self-loops are ignored, so nodes with no other neighbour are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node picks the lowest-hash member of its
    neighbourhood as its representative, and nodes with the same representative are merged. An iteration removes
    a constant fraction of the nodes on average, so a chain of n nodes needs about log n progressively smaller
    iterations. Each hash seed is used twice, which is enough to contract a star of any size. Adjacency lists are
    never collected. The final labels come from composing the mappings from the last iteration back to the first.
    """
    mappings = []
    while True:
        edges = materialize(_normalize_edges(edges), "edges")
        if mappings and edges.isEmpty():
            break
        mappings.append(_choose_neighbours(edges, seed=len(mappings) // 2))
        edges = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])

    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode_rows({"node": F.col(endpoint)} for endpoint in "ab"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.selectExpr(f"node AS {column}", "component AS _label")
    return (
        lookup_join(df, mapping, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
