"""Roll out the supplied models in stages, running a forecast after each step to show its effect."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dawncast.jobs.forecast import forecast_with_models
from dawncast.jobs.versions import Judges, ModelRegistry
from dawncast.models.forest import HYBRID_MODEL
from dawncast.operators.voting import with_votes
from dawncast.sources import tables
from dawncast.sources.store import Store
from dawncast.sources.tables import ROLLOUT_FORECASTS


def simulate_rollout(
    inputs: Store,
    registry: ModelRegistry,
    bars: DataFrame,
    history: DataFrame,
    as_of: date,
) -> DataFrame:
    """Run a four-step rollout in ``registry`` and return the active version's forecasts and votes after each step.

    Step 1 publishes the base trees, the oldest sequence model and the per-series ARIMA orders. Step 2 adds the hybrid
    direction model, step 3 publishes the newest sequence model, and step 4 rolls back step 3. Each step's forecasts are
    stored in ``step-<number>``, and a rerun resumes from the first incomplete step.
    """
    setup = inputs.read(tables.SERIES_SETUP)
    trees = inputs.read(tables.STORED_TREES)
    sequence_models = inputs.read_or_empty(tables.SEQUENCE_MODELS)
    is_hybrid = col("model_name") == HYBRID_MODEL
    arima_orders = setup.select("series_id", "arima_order").dropna()
    base_models = Judges(
        trees.filter(~is_hybrid),
        sequence_models.orderBy("model_id").limit(1),
        arima_orders,
    )

    def publish_hybrid() -> int:
        return registry.publish(
            Judges(trees=trees.filter(is_hybrid)), "hybrid direction model"
        )

    steps = [
        lambda: registry.publish(base_models, "base models"),
        publish_hybrid,
        lambda: registry.publish(
            Judges(sequence_models=sequence_models), "newest sequence model"
        ),
        lambda: registry.roll_back(publish_hybrid()),
    ]
    results = []
    for step_no, step in enumerate(steps, start=1):
        output = registry.inner(f"step-{step_no}")
        if not output.is_marked(ROLLOUT_FORECASTS, "COMPLETE"):
            step()
            model_store = registry.in_use()
            forecasts = with_votes(
                forecast_with_models(
                    model_store, bars, setup, history, output, as_of, save=False
                )
            )
            output.write(
                ROLLOUT_FORECASTS,
                _with_version(forecasts, model_store).withColumn(
                    "step_no", lit(step_no)
                ),
            )
            output.mark(ROLLOUT_FORECASTS, "COMPLETE")
        results.append(output.read(ROLLOUT_FORECASTS))
    return reduce(DataFrame.union, results)


def _with_version(forecasts: DataFrame, model_store: Store) -> DataFrame:
    """Add the version number, sequence model id and ARIMA order used for each forecast."""
    model_id = (
        model_store.read(tables.SEQUENCE_MODELS).agg(F.max("model_id")).first()[0]
    )
    return forecasts.join(
        model_store.read(tables.ARIMA_ORDERS), "series_id", "left"
    ).withColumns(
        {
            "version_no": lit(
                model_store.last_record(tables.VERSION_RECORDS)["version_no"]
            ),
            "gru_model_id": lit(model_id).cast("bigint"),
        }
    )
