"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftpanel.operators.joins import null_safe_join
from giftpanel.runtime.workspace import materialise, materialise_with_count

EDGES_PER_TASK = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` in a two-column edge list with its ``component``, identified by one member.

    In each iteration, every node merges into the lowest-hash node among itself and its neighbours, and the
    resulting self-loops are dropped. This eliminates a constant fraction of the nodes regardless of graph
    topology, so even a long chain takes a logarithmic number of iterations over a shrinking edge list.

    The task count scales down with the edge count, to a minimum of one per core. Every iteration is
    materialised, as is the result.
    """
    remaining_edges, n_edges = materialise_with_count(
        _deduplicate_edges(edges.toDF("a", "b"))
    )
    if not n_edges:
        return remaining_edges.toDF("node", "component")
    mappings = []
    while n_edges:
        n_tasks = max(
            n_edges // EDGES_PER_TASK,
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        mappings.append(
            materialise(
                _select_representatives(remaining_edges, seed=len(mappings)).coalesce(
                    n_tasks
                )
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(remaining_edges, "a", mappings[-1]), "b", mappings[-1]
        )
        remaining_edges, n_edges = materialise_with_count(
            _deduplicate_edges(contracted).coalesce(n_tasks)
        )
    labels = mappings.pop()
    while mappings:
        labels = materialise(_relabel_nodes(mappings.pop(), "component", labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative from ``mapping``, if it has one."""
    joined = null_safe_join(df, mapping.toDF(column, "_merged"), [column], "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
