"""Ensemble of three learners per target, blended with weights selected on a held-out validation period.

By default all members are boosted trees with three different growth styles, trained together in shared passes over
the data. Any member can be replaced by an MLlib estimator; see :mod:`dawncast.models.estimators`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, lit

from dawncast.functions.numeric import sigmoid, total
from dawncast.functions.rows import stack_cases
from dawncast.market import SERIES_DAY_KEY, TARGET_COLUMNS
from dawncast.models.boosting import FittedSet, target_specs
from dawncast.models.estimators import fit_member, with_member
from dawncast.models.forest import MODEL_NAMES, Forest, model_scores
from dawncast.models.growth import Learner, ModelSpec
from dawncast.models.validation import scored_periods
from dawncast.operators.blending import MEMBERS, WEIGHT_COLUMNS, evaluate_holdout_blends
from dawncast.operators.scoring import PREDICTION_COLUMNS
from dawncast.operators.splits import TEST, VALIDATE, Period, explode_by_period
from dawncast.sources.store import create_small_dataframe

# MLlib estimators that replace the default boosted trees, keyed by (target, member number).
Estimators = Mapping[tuple[str, int], Estimator]
# Fitted ensemble members, keyed by name.
Members = Mapping[str, Forest | PipelineModel]

MEMBER_STYLES = dict(zip(MEMBERS, ("depthwise", "subspace", "symmetric")))


def member_name(target: str, member: int) -> str:
    """Return the stored model name for a target and member number."""
    if target not in MODEL_NAMES or member not in MEMBERS:
        raise ValueError(
            f"A member is one of {list(MODEL_NAMES)} and one of {MEMBERS}, not {target, member}."
        )
    return f"{MODEL_NAMES[target]}_member_{member}"


MEMBER_TARGETS = {
    member_name(target, member): target
    for member in MEMBERS
    for target in TARGET_COLUMNS
}
MEMBER_NAMES = tuple(MEMBER_TARGETS)

# This member is also used standalone as the hybrid direction model.
HYBRID_MEMBER = member_name("direction", MEMBERS[-1])


def member_specs(
    learner: Learner = Learner(), estimators: Estimators | None = None
) -> list[ModelSpec]:
    """Return a ``learner`` spec per target and member style, skipping members overridden by ``estimators``."""
    overridden = {member_name(*key) for key in estimators or ()}
    specs = (
        spec
        for style in MEMBER_STYLES.values()
        for spec in target_specs(replace(learner, style=style))
    )
    return [
        replace(spec, name=name)
        for spec, name in zip(specs, MEMBER_NAMES)
        if name not in overridden
    ]


def fit_estimators(
    df: DataFrame, estimators: Estimators | None, cutoff_date: date
) -> dict[str, PipelineModel]:
    """Fit all ``estimators`` using only rows dated before ``cutoff_date``.

    Estimators are fitted sequentially because each holds its own copy of the training data while it runs. A forest's
    copy is several times the size of the input.
    """
    train_df = df.filter(col("trade_date") < cutoff_date)
    return {
        member_name(target, member): fit_member(train_df, target, estimator)
        for (target, member), estimator in (estimators or {}).items()
    }


def _scores_to_predictions(scored_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert the raw ``scores`` struct into one prediction column per tree member."""
    scores = col("scores")
    columns = {
        name: (
            sigmoid(scores[name])
            if MEMBER_TARGETS[name] == "direction"
            else scores[name]
        )
        for name in names
    }
    return scored_df.withColumns(columns).drop("scores")


def _with_member_predictions(df: DataFrame, members: Members) -> DataFrame:
    """Add one prediction column per member, named after the member."""
    forests = {
        name: model for name, model in members.items() if isinstance(model, Forest)
    }
    if forests:
        df = _scores_to_predictions(
            df.withColumn("scores", model_scores(forests)), list(forests)
        )
    for name, model in members.items():
        df = (
            df
            if name in forests
            else with_member(df, name, MEMBER_TARGETS[name], model)
        )
    return df


def with_blended_predictions(
    df: DataFrame, members: Members, weights: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add the three prediction columns, blending each target's members with that target's ``weights``."""
    blends = {
        prediction: total(
            weight * col(member_name(target, num))
            for num, weight in zip(MEMBERS, weights[target])
        )
        for prediction, target in zip(PREDICTION_COLUMNS, TARGET_COLUMNS)
    }
    return _with_member_predictions(df, members).withColumns(blends).drop(*MEMBER_NAMES)


def _unpivot_targets(predicted: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each training row's nine member predictions into three rows, one per target."""
    cases = {}
    for target, label in TARGET_COLUMNS.items():
        cases[target] = {"actual": col(label).cast("double")}
        for member in MEMBERS:
            cases[target][f"pred_{member}"] = member_name(target, member)
    return predicted.select(*keep_cols, stack_cases("target", cases))


def member_predictions(df: DataFrame, members: Members) -> DataFrame:
    """Return the ``actual`` value and each member's prediction per training row and target."""
    return _unpivot_targets(_with_member_predictions(df, members), *SERIES_DAY_KEY)


def with_blend(predictions_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Join ``weights`` on target and add the weighted ``blend``. ``weights`` has at most three rows."""
    blend = total(col(f"w{member}") * col(f"pred_{member}") for member in MEMBERS)
    weighted_df = predictions_df.join(broadcast(weights), "target")
    return weighted_df.select(
        *predictions_df.columns, *WEIGHT_COLUMNS, blend.alias("blend")
    )


def walk_forward_blends(
    df: DataFrame,
    folds: Sequence[Row],
    fitted_sets: Mapping[int, FittedSet],
    estimators: Estimators | None = None,
) -> DataFrame:
    """Return row counts, weights selected on the validation split and all test scores per fold and target.

    ``fitted_sets`` holds each fold's boosted members. The ``estimators`` are fitted here, once per fold.
    """
    forests = {fold.fold: fitted_sets[fold.fold].forests() for fold in folds}

    def get_periods(fold: Row) -> list[Period]:
        return [
            Period(fold.fold, VALIDATE, fold.validate_first, fold.train_end),
            Period(fold.fold, TEST, fold.train_end, fold.test_end),
        ]

    def fit_and_predict_fold(fold: Row) -> DataFrame:
        members = forests[fold.fold] | fit_estimators(
            df, estimators, fold.validate_first
        )
        holdout_df = df.filter(
            col("trade_date").between(fold.validate_first, fold.test_end)
        )
        return _with_member_predictions(
            explode_by_period(holdout_df, get_periods(fold)), members
        )

    if estimators and folds:
        predictions_df = reduce(DataFrame.unionByName, map(fit_and_predict_fold, folds))
    else:
        all_periods = [period for fold in folds for period in get_periods(fold)]
        predictions_df = _scores_to_predictions(
            scored_periods(df, all_periods, forests, MEMBER_NAMES), MEMBER_NAMES
        )
    unpivoted_df = _unpivot_targets(predictions_df, "fold", "split")
    n_fit = [{"fold": fold, "n_fit": fitted_sets[fold].n_rows} for fold in forests]
    counts_df = create_small_dataframe(df.sparkSession, n_fit, "fold int, n_fit bigint")
    return evaluate_holdout_blends(unpivoted_df, ["fold"]).join(counts_df, "fold")


def unpivot_member_scores(blends: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`walk_forward_blends` into one row per member and one for the blend."""
    cases = {
        f"member_{member}": {"weight": f"w{member}", "score": f"score_{member}"}
        for member in MEMBERS
    }
    cases["blend"] = {"weight": lit(1.0), "score": "blend_score"}
    unpivoted_df = blends.select("*", stack_cases("member", cases))
    return unpivoted_df.select(
        "fold", "target", "member", "n_fit", "n_validate", "n_test", "weight", "score"
    )
