"""Connected components using the star operations from Kiveris et al., "Connected Components in MapReduce and Beyond".

Edges point from the larger vertex (child) to the smaller one (parent). Each iteration links a vertex's other parents
to its minimum parent, then links each child to its grandparent. Neither step adds edges, path lengths are halved, and
only minima are aggregated, so the neighbours of a high-degree vertex are never collected in a single task.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.operators.lookup import Lookup

_MIN_BYTES_PER_TASK = 2 << 20


def with_components(df: DataFrame, vertex_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the minimum vertex in each row's connected component, given ``edges`` (``a``, ``b``)."""
    return replace_with_roots(
        df.withColumn("component", F.col(vertex_col)),
        "component",
        find_component_roots(edges),
    )


def find_component_roots(edges: DataFrame) -> Lookup:
    """Map each non-root vertex (``child``) to the minimum vertex of its connected component (``parent``)."""
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    while True:
        forest = _materialise_child_lookup(edges.distinct())
        unconverged = (
            _find_unconverged_vertices(forest.rows) if forest.size_bytes else forest
        )
        if not unconverged.size_bytes:
            return forest
        relinked_edges = unconverged.attach(forest.rows).selectExpr(
            "if(least_parent < parent, parent, child) AS child",
            "coalesce(least_parent, parent) AS parent",
        )
        edges = replace_with_roots(relinked_edges, "parent", unconverged)


def replace_with_roots(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    """Replace each vertex in ``column`` with its root from ``roots``, leaving unmatched vertices unchanged."""
    root_lookup = Lookup(
        roots.rows.toDF(column, "_root"), (column,), roots.size_bytes, roots.salts
    )
    return (
        root_lookup.attach(df)
        .withColumn(column, F.coalesce("_root", column))
        .drop("_root")
    )


def _find_unconverged_vertices(edges: DataFrame) -> Lookup:
    """Return the minimum parent of each vertex that has multiple parents, or both a parent and children."""
    endpoints = edges.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (child, parent)"
    )
    vertices = endpoints.groupBy("child").agg(
        F.min("parent").alias("least_parent"), F.count("*").alias("degree")
    )
    return _materialise_child_lookup(
        vertices.filter("least_parent IS NOT NULL AND degree > 1").drop("degree")
    )


def _materialise_child_lookup(df: DataFrame) -> Lookup:
    """Materialize an iteration's table, coalescing it by size to limit task overhead on repeated reads."""
    lookup = Lookup.of(df, "child", salts=1)
    return replace(
        lookup, rows=lookup.rows.coalesce(1 + lookup.size_bytes // _MIN_BYTES_PER_TASK)
    )
