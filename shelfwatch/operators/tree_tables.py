"""Extract tree and forest structure as DataFrames, using the original feature values and labels."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.classifiers import model_labels
from shelfwatch.operators.ingest import N_FEATURES
from shelfwatch.session import create_small_df
from shelfwatch.sources.scratch import new_scratch_folder

_NODE_SCHEMA = (
    "tree_id int, node_id int, n_rows bigint, n_legitimate bigint, predicted_label double, "
    "slot int, threshold double, left_values array<double>, gain double"
)


@dataclass
class _Node:
    tree_id: int
    node_id: int
    n_rows: int
    n_legitimate: int
    predicted_label: float
    slot: int | None = None
    threshold: float | None = None
    left_values: list[float] | None = None
    gain: float | None = None


def tree_nodes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per node of each tree. The root is node 1, and node n has children 2n and 2n + 1.

    At an internal node, a row goes left if its value at feature index ``slot`` is in ``left_values`` or at most
    ``threshold``, whichever is set. With PCA, ``slot`` is a component index. ``n_rows`` is the number of the
    tree's training samples at the node, and ``probability`` is the fraction of them with label 1.
    """
    nodes_df = create_small_df(spark, map(astuple, _nodes(spark, model)), _NODE_SCHEMA)
    return nodes_df.withColumn("probability", F.try_divide("n_legitimate", "n_rows"))


def feature_importance(
    spark: SparkSession, model: PipelineModel, width: int = N_FEATURES
) -> DataFrame:
    """Return ``(slot, n_splits, importance)`` for each feature.

    Importance is the feature's fraction of a tree's total impurity decrease, averaged over trees.
    """
    split_nodes = [node for node in _nodes(spark, model) if node.slot is not None]
    gain_by_tree = defaultdict(float)
    importance = defaultdict(float)
    for node in split_nodes:
        gain_by_tree[node.tree_id] += node.gain * node.n_rows
    for node in split_nodes:
        importance[node.slot] += (
            node.gain * node.n_rows / gain_by_tree[node.tree_id] / len(gain_by_tree)
        )
    n_splits = Counter(node.slot for node in split_nodes)
    rows = [(slot, n_splits[slot], importance[slot]) for slot in range(width)]
    return create_small_df(spark, rows, "slot int, n_splits int, importance double")


def _nodes(spark: SparkSession, model: PipelineModel) -> list[_Node]:
    if not model.stages:
        return []
    *_, indexer, tree_model, _ = model.stages
    labels = model_labels(model)
    category_maps = indexer.categoryMaps
    saved_nodes = _load_saved_nodes(spark, tree_model)

    def traverse(tree_id: int, saved_id: int, node_id: int) -> Iterator[_Node]:
        row = saved_nodes[tree_id, saved_id]
        counts = dict(zip(labels, map(round, row.impurityStats)))
        node = _Node(
            tree_id,
            node_id,
            sum(counts.values()),
            counts.get(1.0, 0),
            labels[int(row.prediction)],
        )
        if row.leftChild < 0:
            yield node
            return
        node.slot, node.gain, rule = (
            row.split.featureIndex,
            row.gain,
            row.split.leftCategoriesOrThreshold,
        )
        if node.slot in category_maps:
            node.left_values = sorted(
                value
                for value, index in category_maps[node.slot].items()
                if index in rule
            )
        else:
            node.threshold = rule[0]
        yield node
        yield from traverse(tree_id, row.leftChild, 2 * node_id)
        yield from traverse(tree_id, row.rightChild, 2 * node_id + 1)

    return [
        node
        for tree_id, saved_id in sorted(saved_nodes)
        if saved_id == 0
        for node in traverse(tree_id, 0, 1)
    ]


def _load_saved_nodes(spark: SparkSession, tree_model) -> dict[tuple[int, int], Row]:
    """Save the model and read back its nodes, since MLlib has no other public access to node statistics.

    Collecting is safe: the node count is bounded by the depth and number of trees, regardless of data size.
    """
    scratch_dir = new_scratch_folder(spark, "trees")
    tree_model.write().save(scratch_dir.path)
    nodes_df = spark.read.parquet((scratch_dir / "data").path)
    if "nodeData" in nodes_df.columns:
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    else:
        nodes_df = nodes_df.withColumn("treeID", F.lit(0))
    rows = nodes_df.collect()
    scratch_dir.remove()
    return {(row.treeID, row.id): row for row in rows}
