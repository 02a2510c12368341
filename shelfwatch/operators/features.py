"""Feature encoding and profiling for examples with a ``features`` array and, usually, a ``label``."""

from pyspark.ml.feature import (
    IndexToString,
    StringIndexer,
    StringIndexerModel,
    VectorIndexer,
    VectorIndexerModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import all_finite, ratio_or_zero
from shelfwatch.operators.ingest import N_FEATURES
from shelfwatch.operators.ordering import with_running_totals, top_k
from shelfwatch.sources.scratch import materialize

# Features with at most this many distinct values are treated as unordered categoricals.
MAX_CATEGORIES = 4
# The column that holds ``features`` as an MLlib vector.
VECTOR = "vector"


def has_valid_features(width: int = N_FEATURES) -> Column:
    """Check that ``features`` contains exactly ``width`` finite numbers."""
    return all_finite("features", width)


def filter_binary_labels(df: DataFrame) -> DataFrame:
    """Keep rows labelled 0.0 or 1.0, normalizing -0.0 to 0.0 because labels are indexed as strings."""
    return df.filter((F.col("label") == 0) | (F.col("label") == 1)).withColumn(
        "label", F.abs("label")
    )


def assemble_features(df: DataFrame) -> DataFrame:
    """Add ``features`` as the MLlib column ``vector``. Adding 0.0 prevents -0.0 from becoming a separate category."""
    return df.withColumn(
        VECTOR, array_to_vector(F.transform("features", lambda value: value + 0.0))
    )


def index_labels(df: DataFrame) -> StringIndexerModel:
    """Fit an indexer that adds ``label_index``, ordered by descending frequency with lower labels first on ties."""
    return StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc"
    ).fit(df)


def decode_labels(indexer: StringIndexerModel, index_col: str) -> IndexToString:
    """Create a transformer that maps ``index_col`` back to the original label string in ``decoded_label``."""
    return IndexToString(
        inputCol=index_col,
        outputCol="decoded_label",
        labels=list(indexer.labelsArray[0]),
    )


def index_features(
    df: DataFrame, input_col: str = VECTOR, max_categories: int = MAX_CATEGORIES
) -> VectorIndexerModel:
    """Fit an indexer that adds ``indexed``, encoding categorical features and leaving continuous ones unchanged.

    Zero is indexed first, then the other values in ascending order. Unseen values get the next available index.
    """
    indexer = VectorIndexer(
        inputCol=input_col,
        outputCol="indexed",
        maxCategories=max_categories,
        handleInvalid="keep",
    )
    return indexer.fit(df)


def with_label_index(df: DataFrame) -> DataFrame:
    """Add ``label_index`` and its round-tripped ``decoded_label``, using an indexer fitted on ``df``."""
    indexer = index_labels(df)
    indexed = decode_labels(indexer, "label_index").transform(indexer.transform(df))
    return indexed.select(
        *df.columns, F.col("label_index").cast("int"), "decoded_label"
    )


def with_indexed_features(sites: DataFrame) -> DataFrame:
    """Add the ``indexed_features`` array, using an indexer fitted on ``sites``."""
    if sites.isEmpty():
        return sites.withColumn("indexed_features", F.col("features"))
    vectors = assemble_features(sites)
    indexed = index_features(vectors).transform(vectors)
    return indexed.select(
        *sites.columns, vector_to_array("indexed").alias("indexed_features")
    )


def explode_features(sites: DataFrame, *columns: str) -> DataFrame:
    """Explode ``features`` into one ``(*columns, slot, value)`` row per site and feature."""
    return sites.select(*columns, F.posexplode("features").alias("slot", "value"))


def feature_categories(
    sites: DataFrame, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Return ``(slot, category_index, value, n_sites)`` for categorical features, indexed as in ``index_features``."""
    counts = (
        explode_features(sites)
        .groupBy("slot", "value")
        .agg(F.count("*").alias("n_sites"))
    )
    # One value beyond the limit is enough to identify a feature as continuous.
    first_values = top_k(
        counts, [F.col("value") != 0, "value"], max_categories + 1, by=["slot"]
    )
    return (
        first_values.withColumn(
            "n_values", F.count("*").over(Window.partitionBy("slot"))
        )
        .filter(F.col("n_values") <= max_categories)
        .select(
            "slot", (F.col("position") - 1).alias("category_index"), "value", "n_sites"
        )
    )


def gini_gains(examples: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Return ``(slot, n_values, gain)`` with each feature's largest Gini impurity reduction from a single split.

    Every threshold is evaluated. Categories are sorted by their proportion of label 1; for binary labels the optimal
    partition is a split in that order (Breiman et al., Classification and Regression Trees, 1984).
    """
    per_value = explode_features(examples, "label").groupBy("slot", "value")
    counts = materialize(
        per_value.agg(
            F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("ones")
        )
    )
    feature_totals = counts.groupBy("slot").agg(
        F.count("*").alias("n_values"),
        F.sum("n").alias("all_n"),
        F.sum("ones").alias("all_ones"),
    )
    sort_key = F.when(
        F.col("n_values") <= max_categories, F.col("ones") / F.col("n")
    ).otherwise(F.col("value"))
    # ``feature_totals`` has one row per feature, so it is safe to broadcast.
    value_stats = counts.join(F.broadcast(feature_totals), "slot").withColumn(
        "place", sort_key
    )
    splits = with_running_totals(
        value_stats,
        ["place", "value"],
        {"left_n": F.col("n"), "left_ones": F.col("ones")},
        ["slot"],
    )

    def weighted_impurity(n: Column, positives: Column) -> Column:
        return 2 * (n - positives) * ratio_or_zero(positives, n) / F.col("all_n")

    n, positives, left_n, left_positives = (
        F.col(name) for name in ("all_n", "all_ones", "left_n", "left_ones")
    )
    child_impurity = weighted_impurity(left_n, left_positives) + weighted_impurity(
        n - left_n, positives - left_positives
    )
    return splits.groupBy("slot", "n_values").agg(
        F.max(weighted_impurity(n, positives) - child_impurity).alias("gain")
    )
