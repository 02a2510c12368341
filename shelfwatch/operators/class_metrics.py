"""Classification metrics for DataFrames with ``actual`` and ``predicted`` label columns.

Metrics are computed per group of the ``by`` columns, such as a model name. Rows are first aggregated into
confusion matrix cells, so later steps process very little data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import is_finite, ratio_or_zero, total

# Per-label counts: true positives, false positives, false negatives and true negatives.
OUTCOMES = ("tp", "fp", "fn", "tn")


def has_finite_labels() -> Column:
    """Check that both labels are finite, which a row needs in order to be evaluated."""
    return is_finite("actual") & is_finite("predicted")


def is_correct() -> Column:
    return F.col("actual") == F.col("predicted")


def to_label_pairs(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert classifier output to the ``(*by, actual, predicted)`` schema this module expects."""
    return predictions.select(
        *by, F.col("label").alias("actual"), F.col("predicted_label").alias("predicted")
    )


def accuracy(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_correct``, ``accuracy`` and ``test_error``. Rates are null if no row has finite labels."""
    counts = pairs.groupBy(*by).agg(
        F.count_if(has_finite_labels()).alias("n"),
        F.count_if(has_finite_labels() & is_correct()).alias("n_correct"),
    )
    accuracy_col = F.try_divide("n_correct", "n")
    return counts.withColumns(
        {"accuracy": accuracy_col, "test_error": 1.0 - accuracy_col}
    )


def class_labels(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``label`` that appears in ``actual`` or ``predicted``."""
    return (
        _explode_by_label(pairs.filter(has_finite_labels()))
        .select(*by, "label")
        .distinct()
    )


def confusion_matrix(
    pairs: DataFrame, by: Sequence[str] = (), labels: Sequence[float] = ()
) -> DataFrame:
    """Return the count ``n`` for every ordered pair of classes in the data or in ``labels``, including zeros."""
    matrix = _with_labels(
        _count_outcomes(_count_confusion_cells(pairs, by, labels), by), by
    ).withColumn("actual", F.explode("labels"))
    return matrix.select(
        *by,
        "actual",
        F.col("label").alias("predicted"),
        _count_for_actual(F.col("actual")).alias("n"),
    )


def class_report(
    pairs: DataFrame, by: Sequence[str] = (), labels: Sequence[float] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``precision``, ``recall`` and ``fpr`` for each ``label``.

    Precision and recall are 0 when their denominator is 0. The false positive rate is null if there are no negatives.
    """
    tp, fp, fn, tn = (F.col(name) for name in OUTCOMES)
    rates = {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "fpr": F.try_divide(fp, fp + tn),
    }
    return (
        _count_outcomes(_count_confusion_cells(pairs, by, labels), by)
        .drop("predicted_for")
        .withColumns(rates)
    )


def swapped_class_report(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reproduce the output of ``MulticlassMetrics`` when given (label, prediction) instead of (prediction, label).

    With swapped inputs, its precision is actually recall, its false positive rate is the false omission
    rate, its confusion matrix is transposed, and classes that are never predicted are omitted. Use this to
    reconcile metrics that were computed that way.
    """
    tp, fp, fn, tn = (F.col(name) for name in OUTCOMES)
    return _with_labels(
        _count_outcomes(_count_confusion_cells(pairs, by), by).filter(tp + fp > 0), by
    ).select(
        *by,
        "label",
        F.transform("labels", _count_for_actual).alias("matrix_row"),
        ratio_or_zero(tp, tp + fn).alias("printed_precision"),
        F.try_divide(fn, fn + tn).alias("printed_fpr"),
    )


def _count_confusion_cells(
    pairs: DataFrame, by: Sequence[str], labels: Sequence[float] = ()
) -> DataFrame:
    """Count rows per observed class pair as ``n``, adding a zero diagonal cell for any of ``labels`` without one."""
    cells = pairs.filter(has_finite_labels()).select(
        *by, "actual", "predicted", F.lit(1).alias("n")
    )
    if labels:
        required_labels = (
            pairs.groupBy(*by)
            .count()
            .withColumn("label", F.explode(F.lit(list(labels))))
        )
        cells = cells.union(required_labels.select(*by, "label", "label", F.lit(0)))
    return cells.groupBy(*by, "actual", "predicted").agg(F.sum("n").alias("n"))


def _explode_by_label(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct ``label`` in its ``actual`` and ``predicted`` columns."""
    return df.withColumn(
        "label", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )


def _count_outcomes(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each label's ``OUTCOMES`` and ``predicted_for``, a map of its prediction counts by actual class."""
    n = F.col("n")
    is_actual = F.col("actual") == F.col("label")
    is_predicted = F.col("predicted") == F.col("label")
    return (
        _explode_by_label(_with_group_aggregate(cells, by, "all_rows", F.sum(n)))
        .groupBy(*by, "label")
        .agg(
            total(F.when(is_actual & is_predicted, n)).alias("tp"),
            total(F.when(~is_actual, n)).alias("fp"),
            total(F.when(~is_predicted, n)).alias("fn"),
            (F.max("all_rows") - F.sum(n)).alias("tn"),
            F.map_from_entries(
                F.collect_list(F.when(is_predicted, F.struct("actual", n)))
            ).alias("predicted_for"),
        )
    )


def _with_labels(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    return _with_group_aggregate(
        outcomes, by, "labels", F.sort_array(F.collect_list("label"))
    )


def _with_group_aggregate(
    df: DataFrame, by: Sequence[str], output_col: str, aggregate: Column
) -> DataFrame:
    """Add a group-level aggregate to every row. Each group is collected into an array, so it must be small."""
    row_struct = F.struct(*(column for column in df.columns if column not in by))
    groups = df.groupBy(*by).agg(
        F.collect_list(row_struct).alias("cells"), aggregate.alias(output_col)
    )
    return groups.select(*by, F.inline("cells"), output_col)


def _count_for_actual(actual: Column) -> Column:
    return F.coalesce(F.try_element_at("predicted_for", actual), F.lit(0))
