"""Train and save site classifiers. Each saved model includes its label and feature encoding."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from shelfwatch.operators.classifiers import (
    RANDOM_FOREST,
    TreeSettings,
    fit_pipeline,
    prepare_examples,
)
from shelfwatch.operators.tree_tuning import cross_validate_depth
from shelfwatch.sources.outputs import OutputFolder


def train_classifier(
    examples: DataFrame, output_dir: str, settings: TreeSettings = RANDOM_FOREST
) -> str:
    """Train on all examples, save to ``<output_dir>/model``, and return that path for ``PipelineModel.load``."""
    examples = prepare_examples(examples)
    folder = OutputFolder.for_run(output_dir, {"examples": examples}, asdict(settings))
    return folder.publish(
        "model", lambda path: fit_pipeline(examples, settings).save(path)
    )


def tune_forest(
    examples: DataFrame,
    id_col: str,
    output_dir: str,
    settings: TreeSettings = RANDOM_FOREST,
) -> DataFrame:
    """Cross-validate tree depths, then write and return the report.

    The model is refitted on all examples with the best depth and saved to ``<output_dir>/model``.
    """
    examples = prepare_examples(examples)
    folder = OutputFolder.for_run(
        output_dir,
        {"examples": examples},
        {"tuned": asdict(settings), "row_id": id_col},
    )
    report_df = folder.table(
        "cross_validation", lambda: cross_validate_depth(examples, id_col, settings)
    )
    best_settings = replace(
        settings, max_depth=report_df.filter("is_best").first().max_depth
    )
    folder.publish(
        "model", lambda path: fit_pipeline(examples, best_settings).save(path)
    )
    return report_df
