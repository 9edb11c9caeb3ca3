"""Model registry commands. Each returns the version history with the active version flagged."""

from pyspark.sql import DataFrame, SparkSession

from dawncast.jobs.versions import Judges, ModelRegistry
from dawncast.sources.store import MissingTableError, Store


def publish_models(
    spark: SparkSession,
    model_dir: str,
    source_dir: str,
    label: str | None = None,
    trees: bool = True,
    sequence_model: bool = True,
    arima_orders: bool = True,
) -> DataFrame:
    """Publish the selected trees, sequence model and ARIMA orders found in ``source_dir``, keeping the other models."""
    available = Judges.found_in(Store(spark, source_dir))
    selected = Judges(
        *(
            model if enabled else None
            for model, enabled in zip(available, (trees, sequence_model, arima_orders))
        )
    )
    if all(model is None for model in selected):
        raise MissingTableError(
            f"There are no models to publish in {source_dir}. Run a training job there first."
        )
    registry = ModelRegistry(spark, model_dir)
    registry.publish(selected, label)
    return registry.history()


def roll_back_models(
    spark: SparkSession, model_dir: str, version_no: int | None = None
) -> DataFrame:
    """Roll back to a committed version, by default the parent of the active version."""
    registry = ModelRegistry(spark, model_dir)
    registry.roll_back(version_no)
    return registry.history()


def list_model_versions(spark: SparkSession, model_dir: str) -> DataFrame:
    """List the committed versions with each one's parent, what it replaced and whether it is active."""
    return ModelRegistry(spark, model_dir).history()
