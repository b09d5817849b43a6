"""Model training and persistence."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from tradelens.sources.scratch import checkpoint_rows, new_scratch_path

# Round predictions to hide floating-point noise from non-deterministic summation order.
PREDICTION_DECIMALS = 6


def fit_and_reload(
    pipeline: Pipeline, train_df: DataFrame, model_dir: str | None
) -> PipelineModel | None:
    """Fit the pipeline, save it to a new directory and return the reloaded model, or None if ``train_df`` is empty.

    Scoring with the reloaded model guarantees that the saved model is the one that produced the scores.
    """
    train_df = checkpoint_rows(train_df)
    if train_df.isEmpty():
        return None
    model_dir = model_dir or new_scratch_path(train_df.sparkSession, "model")
    pipeline.fit(train_df).save(model_dir)
    return PipelineModel.load(model_dir)
