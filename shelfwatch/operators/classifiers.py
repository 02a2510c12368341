"""Decision tree and random forest classifiers for examples with a feature ``vector`` and a 0.0/1.0 ``label``."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.features import (
    MAX_CATEGORIES,
    assemble_features,
    decode_labels,
    index_features,
    index_labels,
)
from shelfwatch.operators.pca import N_COMPONENTS, PROJECTED, pca_fit
from shelfwatch.operators.splits import train_test_split
from shelfwatch.session import run_concurrently
from shelfwatch.sources.scratch import checkpoint_rows

# Gains below this threshold are floating-point noise and should not trigger a split.
_MIN_INFO_GAIN = 1e-12
# MLlib requires at least as many rows as a feature has categories, including the one for unseen values.
# Smaller training sets are padded with zero-weight copies.
_MIN_ROWS = MAX_CATEGORIES + 1


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a Gini decision tree, or a bootstrapped forest sampling sqrt(n_features) per node.

    If ``pca_k`` is set, the trees are trained on that many principal components instead of the raw features.
    """

    num_trees: int = 1
    pca_k: int | None = None
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 5

    def estimator(self) -> DecisionTreeClassifier | RandomForestClassifier:
        common_params = {
            "labelCol": "label_index",
            "featuresCol": "indexed",
            "probabilityCol": "class_shares",
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "minInfoGain": _MIN_INFO_GAIN,
            "seed": self.seed,
        }
        if self.num_trees == 1:
            return DecisionTreeClassifier(**common_params)
        return RandomForestClassifier(numTrees=self.num_trees, **common_params)


DECISION_TREE = TreeSettings()
RANDOM_FOREST = TreeSettings(num_trees=10)
PCA_DECISION_TREE = TreeSettings(pca_k=N_COMPONENTS)
PCA_RANDOM_FOREST = TreeSettings(num_trees=12, pca_k=N_COMPONENTS)


@dataclass(frozen=True)
class Coding:
    """Fitted preprocessing stages: the label indexer and the transformers from ``vector`` to ``indexed``."""

    labels: StringIndexerModel
    features: list[Transformer]

    @classmethod
    def fit(cls, examples: DataFrame, pca_k: int | None = None) -> "Coding":
        fit_tasks = [
            lambda: index_labels(examples),
            lambda: _fit_feature_stages(examples, pca_k),
        ]
        return cls(*run_concurrently(examples.sparkSession, fit_tasks))


def prepare_examples(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array to ``vector`` and checkpoint it, since training makes many passes."""
    return checkpoint_rows(assemble_features(df).drop("features"))


def fit_pipeline(
    train: DataFrame, settings: TreeSettings, preprocessing: Coding | None = None
) -> PipelineModel:
    """Fit a persistable pipeline of label indexing, feature encoding, classification and label decoding.

    Preprocessing is fitted on ``train`` unless provided. An empty training set gives a model with no stages,
    which raises an error when scoring any row.
    """
    n_rows = len(train.select().take(_MIN_ROWS))
    if not n_rows:
        return PipelineModel([])
    preprocessing = preprocessing or Coding.fit(train, settings.pca_k)
    stages = [preprocessing.labels, *preprocessing.features]
    estimator = settings.estimator()
    if n_rows < _MIN_ROWS:
        train = train.withColumn("weight", F.explode(F.lit([1.0] + [0.0] * _MIN_ROWS)))
        estimator.setWeightCol("weight")
    classifier = estimator.fit(PipelineModel(stages).transform(train))
    return PipelineModel(
        [
            *stages,
            classifier,
            decode_labels(preprocessing.labels, classifier.getPredictionCol()),
        ]
    )


def model_labels(model: PipelineModel) -> list[float]:
    """Return the model's original labels, ordered by class index."""
    return [float(label) for label in model.stages[0].labelsArray[0]]


def classify(model: PipelineModel, df: DataFrame, details: bool = False) -> DataFrame:
    """Add ``predicted_label`` and the ``probability`` of label 1.0 to a batch or stream with a ``vector`` column.

    ``details`` also adds ``predicted_index``, the raw predictions (``class_scores``) and the class probabilities
    (``class_shares``). Both arrays follow the order of ``model_labels``.
    """
    output_cols = {
        "predicted_label": F.col("decoded_label").cast("double"),
        "probability": F.lit(0.0),
        "predicted_index": F.col("prediction").cast("int"),
        "class_scores": vector_to_array("rawPrediction"),
        "class_shares": vector_to_array("class_shares"),
    }
    if model.stages:
        if 1.0 in (labels := model_labels(model)):
            output_cols["probability"] = output_cols["class_shares"][labels.index(1.0)]
        # Skip the label indexer so that scoring does not require the true label.
        predictions = PipelineModel(model.stages[1:]).transform(df)
    else:
        # Empty input still returns the usual schema. Raise inside a filter so the optimizer cannot prune the check.
        guarded = df.filter(
            F.isnull(F.raise_error("the classifier had no training examples"))
        )
        dummy_scores = dict.fromkeys(
            ["rawPrediction", "class_shares"], array_to_vector(F.lit([0.0]))
        )
        predictions = guarded.withColumns(
            dummy_scores | dict.fromkeys(["decoded_label", "prediction"], F.lit(None))
        )
    output_names = output_cols if details else ["predicted_label", "probability"]
    return predictions.select(
        *df.columns, *(output_cols[name].alias(name) for name in output_names)
    )


def classify_holdout(
    examples: DataFrame, id_col: str, settings: TreeSettings
) -> tuple[PipelineModel, DataFrame]:
    """Train on an 80/20 train/test split and return the model and its test set predictions.

    Preprocessing is fitted on all examples so the test set has no unseen categories. The test set is held out
    only from the classifier.
    """
    train, test = train_test_split(examples, [id_col])
    model = fit_pipeline(train, settings, Coding.fit(examples, settings.pca_k))
    return model, classify(model, test)


def _fit_feature_stages(examples: DataFrame, pca_k: int | None) -> list[Transformer]:
    n_rows = len(examples.select().take(2))
    if not n_rows:
        return []
    if not pca_k:
        return [index_features(examples)]
    # MLlib needs at least two rows to compute covariance. Duplicating a single row keeps its covariance at zero.
    pca = pca_fit(examples if n_rows > 1 else examples.union(examples), pca_k)
    return [pca, index_features(pca.transform(examples), PROJECTED)]
