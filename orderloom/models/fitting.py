"""Shared helpers for fitting and saving models. Load a saved model with ``PipelineModel.load``."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orderloom.sources.workspace import new_folder


def fit_and_save(
    stages: list, training: DataFrame, path: str | None, default: float = 0.0
) -> PipelineModel:
    """Fit ``stages`` and save the model to a new directory, by default under the shared directory.

    If the training set is empty, the model's ``prediction`` is always ``default``.
    """
    if training.isEmpty():
        constant_sql = (
            f"SELECT *, CAST({default} AS DOUBLE) AS prediction FROM __THIS__"
        )
        model = PipelineModel([SQLTransformer(statement=constant_sql)])
    else:
        model = Pipeline(stages=stages).fit(training)
    path = path or new_folder(training.sparkSession, "model")
    model.save(path)
    # A freshly fitted model's training summary references the SparkSession, which cannot always
    # be serialized to executors. Reloading the saved model keeps only what scoring needs.
    has_summary = getattr(model.stages[-1], "hasSummary", False)
    return PipelineModel.load(path) if has_summary else model


def positive_probability(scored: DataFrame) -> Column:
    """Return the positive-class probability from a binary classifier or its constant fallback."""
    if "probability" in scored.columns:
        return vector_to_array(col("probability"))[1]
    return col("prediction")
