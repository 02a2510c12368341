"""Connected components using only DataFrame operations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import stored
from shelfwatch.sources.scratch import WorkingTable


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for each endpoint of the edges ``(a, b)``. A component's leader is one of its nodes.

    Each iteration merges every node into the lowest-priority node within two hops and rebuilds the edges between
    the merged nodes. A star of any size contracts in one iteration. With new random priorities per iteration, any
    graph shrinks by a constant factor regardless of diameter (randomised contraction; Boegeholz, Brand and Todor, 2020).

    Nodes may be of any orderable type. Self-loops and edges with a null endpoint are ignored.
    """
    edge_table = WorkingTable()
    one_hop_table = WorkingTable()
    contractions = []
    for seed in count():
        symmetric_edges = links.filter("a != b").selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        edges = edge_table.replace(symmetric_edges.distinct())
        if edges.isEmpty():
            break
        one_hop_leaders = one_hop_table.replace(
            _select_min_priority_leaders(
                edges.select("a", F.explode(F.array("a", "b")).alias("leader")), seed
            )
        )
        leaders = stored(
            _select_min_priority_leaders(
                edges.join(one_hop_leaders.toDF("b", "leader"), "b"), seed
            )
        )
        contractions.append(leaders)
        contracted_edges = (
            edges.filter("a < b")
            .join(leaders.toDF("a", "x"), "a")
            .join(leaders.toDF("b", "y"), "b")
        )
        links = contracted_edges.selectExpr("x AS a", "y AS b")

    components = contractions.pop() if contractions else edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        joined = contraction.join(components.toDF("leader", "later"), "leader", "left")
        components = stored(
            joined.select("node", F.coalesce("later", "leader").alias("leader"))
        )
    return components


def _select_min_priority_leaders(candidates: DataFrame, seed: int) -> DataFrame:
    priority = F.xxhash64(F.lit(seed), "leader")
    return candidates.groupBy(F.col("a").alias("node")).agg(
        F.min_by("leader", priority).alias("leader")
    )
