"""Validate, tune, fit and save models using the stored feature and target tables."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp, struct, when

from dawncast.jobs.prepare import read_training_rows, spooled_training_rows
from dawncast.market import FEATURES, SERIES_DAY_KEY
from dawncast.models import autoregression, ensemble, per_series, sequence, validation
from dawncast.models.boosting import TrainingSet, fit_set, fit_sets, target_specs
from dawncast.models.estimators import load_member, save_member
from dawncast.models.forest import (
    HYBRID_MODEL,
    MODEL_NAMES,
    Forest,
    load_forests,
    load_production_models,
    models_to_dataframe,
)
from dawncast.models.growth import FittedModel, Learner
from dawncast.models.sequence_training import SequenceSettings, fit_sequence_model
from dawncast.operators import blending
from dawncast.operators.metrics import summarize_periods
from dawncast.operators.ranking import pooled_direction_metrics
from dawncast.operators.relational import spread_by
from dawncast.operators.scoring import (
    ACTUAL_COLUMNS,
    PREDICTION_COLUMNS,
    scored_training_rows,
)
from dawncast.operators.splits import FIT, VALIDATE, with_holdout_split
from dawncast.session import spooled
from dawncast.sources import tables
from dawncast.sources.store import Store, create_small_dataframe
from dawncast.sources.tables import Table

# Maps each feature importance column to the target whose model it describes.
IMPORTANCE_COLUMNS = {
    "importance_high": "high",
    "importance_low": "low",
    "importance_dir": "direction",
}

# Folds are numbered from 1. Fold 0 is reserved for the final models, which are fitted in the same passes over the data.
_FINAL_FOLD = 0


def _write_records(store: Store, table: Table, records: Sequence[Mapping]) -> None:
    store.write(
        table, create_small_dataframe(store.spark, records, table.schema).coalesce(1)
    )


def write_parameters(store: Store, learner: Learner) -> None:
    """Save the tree count, depth and learning rate for :func:`fit_final_models` to use."""
    _write_records(store, tables.BEST_PARAMETERS, [asdict(learner)])


def load_tuned_learner(store: Store, default: Learner = Learner()) -> Learner:
    """Return ``default`` overridden with the stored hyperparameters, if any."""
    best_params = store.read_or_empty(tables.BEST_PARAMETERS, warn=False).first()
    return replace(default, **best_params.asDict()) if best_params else default


def production_models(store: Store) -> dict[str, Forest]:
    """Load the stored high, low and direction models.

    If no hybrid direction model is stored with them, fall back to the ensemble's third member, if it is a tree model.
    """
    forests = load_production_models(store.read(tables.STORED_TREES))
    if HYBRID_MODEL not in forests and store.has(tables.ENSEMBLE_TREES):
        fallback = load_forests(
            store.read(tables.ENSEMBLE_TREES), [], [ensemble.HYBRID_MEMBER]
        )
        forests |= {HYBRID_MODEL: forest for forest in fallback.values()}
    return forests


def _load_ensemble_members(store: Store) -> ensemble.Members:
    """Load the nine ensemble members. Members missing from the trees table were fitted by an MLlib estimator."""
    forests = load_forests(store.read(tables.ENSEMBLE_TREES), [], ensemble.MEMBER_NAMES)
    return {
        name: forests[name] if name in forests else load_member(store, name)
        for name in ensemble.MEMBER_NAMES
    }


def load_ensembles(store: Store) -> tuple[ensemble.Members, dict[str, Sequence[float]]]:
    """Load the nine members and each target's blend weights. Targets with no validation data get the default weights."""
    default_weights = [
        units / blending.WEIGHT_UNITS for units in blending.DEFAULT_WEIGHTS
    ]
    stored_weights = {
        target: weights
        for target, *weights in store.read(tables.ENSEMBLE_WEIGHTS).collect()
    }
    return (
        _load_ensemble_members(store),
        dict.fromkeys(MODEL_NAMES, default_weights) | stored_weights,
    )


def write_models(
    store: Store, table: Table, models: Mapping[str, FittedModel]
) -> DataFrame:
    """Write tree models to ``table``, keyed by model name."""
    trees = {name: model.trees for name, model in models.items()}
    return store.write(
        table,
        (
            models_to_dataframe(store.spark, trees)
            if trees
            else create_small_dataframe(store.spark, [], table.schema)
        ),
    )


def _write_importance(store: Store, models: Mapping[str, FittedModel]) -> None:
    records = [{"feature": feature} for feature in FEATURES]
    for column, target in IMPORTANCE_COLUMNS.items():
        gains = models[MODEL_NAMES[target]].gains
        for record, gain in zip(records, gains):
            record[column] = gain / gains.sum() if gain else 0.0
    records.sort(key=lambda record: (-record["importance_high"], record["feature"]))
    ranked = [
        record | {"rank_no": rank} for rank, record in enumerate(records, start=1)
    ]
    _write_records(store, tables.FEATURE_IMPORTANCE, ranked)


def _write_run_record(
    store: Store, name: str, n_rows: int, n_folds: int, **summaries: DataFrame
) -> None:
    """Write run metadata as one JSON line. Each summary (a few rows per target) is collected into an array field."""
    record = {"n_rows": n_rows, "n_folds": n_folds, "features": FEATURES}
    record |= {
        field: [row.asDict() for row in sorted(df.collect())]
        for field, df in summaries.items()
    }
    summary_ddl = "".join(
        f", {field} array<{df.schema.simpleString()}>"
        for field, df in summaries.items()
    )
    run_df = create_small_dataframe(
        store.spark,
        [record],
        f"n_rows bigint, n_folds int, features array<string>{summary_ddl}",
    )
    store.report(
        name, run_df.select(localtimestamp().alias("trained_at"), "*"), format="json"
    )


def _write_final_models(
    store: Store, models: Mapping[str, FittedModel], learner: Learner
) -> None:
    write_models(store, tables.STORED_TREES, models)
    _write_importance(store, models)
    _write_records(
        store, tables.MODEL_SETTINGS, [asdict(learner) | {"features": FEATURES}]
    )


def fit_final_models(
    store: Store, default: Learner = Learner(), joined: DataFrame | None = None
) -> None:
    """Fit the three production models on all rows, using the tuned hyperparameters if available.

    Writes ``stored_trees``, ``feature_importance`` and ``model_settings``, which records the feature order. Pass
    already joined training rows as ``joined`` to avoid repeating the join.
    """
    learner = load_tuned_learner(store, default)
    with spooled_training_rows(store) if joined is None else nullcontext(joined) as df:
        _write_final_models(
            store, fit_set(df, TrainingSet(target_specs(learner))).models, learner
        )


def train_walk_forward(store: Store, learner: Learner = Learner()) -> DataFrame:
    """Run monthly walk-forward validation of ``learner``, save the final models and return the fold metrics.

    Writes the same tables as :func:`fit_final_models`, plus the out-of-sample ``walk_forward_rows``, the
    ``walk_forward_summary`` and the ``training_run`` record. Tuned hyperparameters were selected using all dates, so
    they apply only to the final models to avoid data leakage.
    """
    final_learner = load_tuned_learner(store, learner)
    with spooled_training_rows(store) as df:
        folds = validation.pooled_folds(df)
        training_sets = {
            fold.fold: TrainingSet(target_specs(learner), fold.train_end)
            for fold in folds
        }
        fitted = fit_sets(
            df, training_sets | {_FINAL_FOLD: TrainingSet(target_specs(final_learner))}
        )
        predictions = store.write(
            tables.WALK_FORWARD_ROWS,
            validation.walk_forward_predictions(df, folds, fitted),
        )
    metrics = store.report(
        "walk_forward_metrics", validation.fold_metrics(predictions, folds, fitted)
    )
    summary = summarize_periods(metrics, ["target"], validation.FOLD_METRICS, "n_folds")
    summary = store.report("walk_forward_summary", summary)
    _write_final_models(store, fitted[_FINAL_FOLD].models, final_learner)
    _write_run_record(
        store, "training_run", fitted[_FINAL_FOLD].n_rows, len(folds), summary=summary
    )
    return metrics


def _write_final_ensembles(
    store: Store,
    df: DataFrame,
    boosted_models: Mapping[str, FittedModel],
    estimators: ensemble.Estimators | None,
    validate_first: date,
) -> DataFrame:
    for name, model in ensemble.fit_estimators(df, estimators, validate_first).items():
        save_member(store, name, model)
    write_models(store, tables.ENSEMBLE_TREES, boosted_models)
    validation_df = df.filter(col("trade_date") >= validate_first)
    predictions = store.report(
        "ensemble_validation_rows",
        ensemble.member_predictions(validation_df, _load_ensemble_members(store)),
    )
    return ensemble.with_blend(
        predictions,
        store.write(
            tables.ENSEMBLE_WEIGHTS, blending.find_best_weights(predictions, keys=())
        ),
    )


def _estimators_if_trainable(
    estimators: ensemble.Estimators | None, df: DataFrame, cutoff_date: date
) -> ensemble.Estimators | None:
    """Return ``estimators`` if there are rows before ``cutoff_date``, otherwise ``None``.

    MLlib cannot fit on an empty DataFrame. In that case all members fall back to boosting and score 0.
    """
    return (
        estimators
        if estimators and not df.filter(col("trade_date") < cutoff_date).isEmpty()
        else None
    )


def fit_final_ensembles(
    store: Store,
    learner: Learner = Learner(),
    estimators: ensemble.Estimators | None = None,
) -> DataFrame:
    """Fit nine members on the first 80% of dates, select blend weights on the rest, and save both.

    ``estimators`` replaces some or all members with MLlib estimators, e.g. ``{("high", 2): GBTRegressor()}``.
    Returns the predictions of the reloaded members and their blend for the validation dates.
    """
    with spooled_training_rows(store) as df:
        validate_first = validation.pooled_holdout_start(df)
        estimators = _estimators_if_trainable(estimators, df, validate_first)
        fitted = fit_set(
            df, TrainingSet(ensemble.member_specs(learner, estimators), validate_first)
        )
        return _write_final_ensembles(
            store, df, fitted.models, estimators, validate_first
        )


def train_ensemble_walk_forward(
    store: Store,
    learner: Learner = Learner(),
    estimators: ensemble.Estimators | None = None,
) -> DataFrame:
    """Run monthly walk-forward validation of members and blends, save the final ensembles and return the fold scores.

    Writes the same outputs as :func:`fit_final_ensembles`, plus the ``ensemble_summary``, the ``ensemble_lift`` over
    the first member and the ``ensemble_run`` record.
    """
    with spooled_training_rows(store) as df:
        folds = validation.pooled_folds(df)
        validate_first = validation.pooled_holdout_start(df)
        estimators = _estimators_if_trainable(estimators, df, validate_first)
        specs = ensemble.member_specs(learner, estimators)
        training_sets = {
            fold.fold: TrainingSet(specs, fold.validate_first) for fold in folds
        }
        fitted = fit_sets(
            df, training_sets | {_FINAL_FOLD: TrainingSet(specs, validate_first)}
        )
        blends = store.report(
            "ensemble_folds",
            ensemble.walk_forward_blends(df, folds, fitted, estimators),
        )
        _write_final_ensembles(
            store, df, fitted[_FINAL_FOLD].models, estimators, validate_first
        )
    scores = ensemble.unpivot_member_scores(blends)
    summary = summarize_periods(
        scores, ["target", "member"], ["score"], "n_folds"
    ).drop("metric")
    _write_run_record(
        store,
        "ensemble_run",
        store.read(tables.FEATURE_TABLE).count(),
        len(folds),
        summary=store.report("ensemble_summary", summary),
        lift=store.report(
            "ensemble_lift", blending.compute_lift_over_first_member(blends, keys=())
        ),
        final_weights=store.read(tables.ENSEMBLE_WEIGHTS),
    )
    return scores


def tune_range_model(store: Store, **grid: Sequence[float]) -> DataFrame:
    """Run a grid search for the high model. Writes ``tuning_results``, ``tuning_surface`` and ``best_parameters``.

    Uses the feature order of the stored models, if any. ``grid`` can override ``tree_counts``, ``depths`` or
    ``learning_rates``.
    """
    model_settings = store.read_or_empty(tables.MODEL_SETTINGS, warn=False).first()
    with spooled_training_rows(store) as df:
        search_results = validation.search_parameters(
            df, model_settings.features if model_settings else FEATURES, **grid
        )
    candidates = store.report("tuning_results", search_results.coalesce(1))
    store.report(
        "tuning_surface",
        validation.error_surface(candidates, grid.get("depths", validation.DEPTHS)),
    )
    if not candidates.isEmpty():
        store.write(tables.BEST_PARAMETERS, candidates.filter("is_best"))
    return candidates


def train_per_series_models(store: Store, learner: Learner = Learner()) -> DataFrame:
    """Fit per-series models, write them to ``series_trees`` and return the reloaded models' holdout predictions."""
    with spooled(
        with_holdout_split(spread_by(read_training_rows(store), "series_id"))
    ) as df:
        train_df, validation_df = (
            df.filter(col("split") == split) for split in (FIT, VALIDATE)
        )
        trees = store.write(
            tables.SERIES_TREES, per_series.fit_series_models(train_df, learner)
        )
        scored_df = scored_training_rows(
            per_series.with_series_predictions(validation_df, trees)
        )
        columns = (
            *SERIES_DAY_KEY,
            "n_fit",
            *ACTUAL_COLUMNS,
            *PREDICTION_COLUMNS,
            "pred_direction",
        )
        return store.report("series_predictions", scored_df.select(*columns))


def select_arima_orders(store: Store) -> DataFrame:
    """Write and return each series' ``arima_candidates``, and write its best order to ``arima_orders``."""
    candidates = store.report(
        "arima_candidates",
        autoregression.order_candidates(store.read(tables.FEATURE_TABLE)),
    )
    store.write(
        tables.ARIMA_ORDERS,
        candidates.filter("is_best").withColumn("arima_order", struct("p", "d", "q")),
    )
    return candidates


def train_sequence_model(
    store: Store, settings: SequenceSettings = SequenceSettings()
) -> DataFrame:
    """Fit the sequence model on the first 80% of dates and append it to ``sequence_models`` as the latest version.

    Returns the reloaded model's accuracy and ROC AUC on the training and validation splits.
    """
    with spooled_training_rows(store) as df:
        is_train = col("trade_date") < validation.pooled_holdout_start(df)
        fitted = fit_sequence_model(df.filter(is_train), settings)
        model_id = 1 + (
            store.read_or_empty(tables.SEQUENCE_MODELS, warn=False)
            .agg(F.max("model_id"))
            .first()[0]
            or 0
        )
        model_df = create_small_dataframe(
            store.spark, [fitted.to_record(model_id)], tables.SEQUENCE_MODELS.schema
        )
        store.append(tables.SEQUENCE_MODELS, model_df)

        model = sequence.load_latest_model(store.read(tables.SEQUENCE_MODELS))
        scored_df = sequence.score_windows(
            sequence.sequence_windows(df, model, "direction"), model
        ).select(
            lit(model_id).cast("bigint").alias("model_id"),
            when(is_train, FIT).otherwise(VALIDATE).alias("split"),
            col("direction").alias("actual_direction"),
            col("gru_prob").alias("pred_direction_prob"),
        )
        return store.report(
            "sequence_model_quality",
            pooled_direction_metrics(scored_df, ["model_id", "split"]),
        )
