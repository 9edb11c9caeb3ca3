"""Blend the predictions of three ensemble members and grid-search for the best weights.

The search reads *member rows*: ``target``, ``actual`` and ``pred_1`` to ``pred_3``. A blend's score is its mean
absolute error for a range target and its accuracy for direction. Each candidate is one sum in a single aggregation,
which avoids both cross-joining the rows with the grid and shuffling them before partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_position,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    get,
    inline,
    lag,
    row_number,
    struct,
    transform,
    when,
    zip_with,
)

from dawncast.functions.dates import month_start
from dawncast.functions.direction import predicts_rise
from dawncast.functions.numeric import percent_change, total
from dawncast.functions.rows import alias_columns, stack_cases
from dawncast.functions.windows import date_window
from dawncast.market import SERIES_DAY_KEY, TARGET_COLUMNS
from dawncast.operators.scoring import ACTUAL_COLUMNS, PREDICTION_COLUMNS
from dawncast.operators.splits import TEST, VALIDATE, fit_size

MEMBERS = (1, 2, 3)
WEIGHT_COLUMNS = tuple(f"w{member}" for member in MEMBERS)

# Weights are in units of 1/20. The grid lists the candidates in tie-breaking order.
WEIGHT_UNITS = 20
DEFAULT_WEIGHTS = (8, 7, 5)
WEIGHT_GRID = tuple(
    (a, b, WEIGHT_UNITS - a - b)
    for a in range(4, 14)
    for b in range(4, 14)
    if 2 <= WEIGHT_UNITS - a - b <= 11
)

# Scores within this tolerance are tied, so floating-point summation order cannot affect which candidate is chosen.
TIE_TOLERANCE = 1e-12


def pivot_member_predictions(scores: DataFrame, *shared_columns: str) -> DataFrame:
    """Pivot predictions to ``<prediction>_<member>`` columns, one row per series and day scored by all three members.

    ``shared_columns`` must have the same value for every member of a series and day.
    """
    pivoted = {
        f"{prediction}_{member}": F.max(
            when(col("member_no") == member, col(prediction))
        )
        for prediction in PREDICTION_COLUMNS
        for member in MEMBERS
    }
    return (
        scores.groupBy(*SERIES_DAY_KEY, *shared_columns)
        .agg(*alias_columns(pivoted))
        .dropna(subset=list(pivoted))
    )


def blend_predictions(
    scores: DataFrame, weights: Sequence[int] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute weighted mean predictions per series and day, plus the blend's and each member's predicted direction."""
    blends = {
        prediction.replace("pred_", "blend_"): total(
            w * col(f"{prediction}_{m}") for m, w in zip(MEMBERS, weights)
        )
        / sum(weights)
        for prediction in PREDICTION_COLUMNS
    }
    probabilities = {"blend_direction": blends["blend_direction_prob"]}
    probabilities |= {
        f"direction_{member}": col(f"pred_direction_prob_{member}")
        for member in MEMBERS
    }
    directions = {
        name: predicts_rise(probability).cast("int")
        for name, probability in probabilities.items()
    }
    return pivot_member_predictions(scores).select(
        *SERIES_DAY_KEY, *alias_columns(blends | directions)
    )


def explode_targets() -> Column:
    """Return a generator column that unpivots a day's actuals and predictions into one member row per target."""
    cases = {
        target: {
            "actual": col(actual).cast("double"),
            **{f"pred_{m}": f"{prediction}_{m}" for m in MEMBERS},
        }
        for target, actual, prediction in zip(
            TARGET_COLUMNS, ACTUAL_COLUMNS, PREDICTION_COLUMNS
        )
    }
    return stack_cases("target", cases)


def filter_complete_days(scored: DataFrame) -> DataFrame:
    """Return the days scored by all three members, pivoted and partitioned by series for downstream steps."""
    return pivot_member_predictions(scored.repartition("series_id"), *ACTUAL_COLUMNS)


def _score_sql(weighted_sum: str, total_weight: int) -> str:
    is_correct = f"double(double({weighted_sum} > {total_weight / 2}D) = actual)"
    return f"sum(if(is_direction, {is_correct}, abs(actual - ({weighted_sum}) / {total_weight}))) / count(*)"


def _score_weight_grid(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, all candidates' ``scores`` and each member's own ``score_<member>`` per key and target."""
    weighted_sums = (
        " + ".join(f"{w} * pred_{m}" for m, w in zip(MEMBERS, weights))
        for weights in WEIGHT_GRID
    )
    return (
        rows.withColumn("is_direction", col("target") == "direction")
        .groupBy(*keys, "target")
        .agg(
            count("*").alias("n_rows"),
            F.expr(
                f"array({', '.join(_score_sql(expr, WEIGHT_UNITS) for expr in weighted_sums)})"
            ).alias("scores"),
            *(
                F.expr(_score_sql(f"pred_{member}", 1)).alias(f"score_{member}")
                for member in MEMBERS
            ),
        )
    )


def _best_candidate_index() -> Column:
    """Return the grid index of the first best candidate, or of the default if the best direction accuracy is 0."""
    is_direction = col("target") == "direction"
    best_score = when(is_direction, array_max("scores")).otherwise(array_min("scores"))
    is_best = zip_with(
        "scores",
        array_repeat(best_score, len(WEIGHT_GRID)),
        lambda score, best: F.abs(score - best) <= TIE_TOLERANCE,
    )
    best_index = array_position(is_best, True).cast("int") - 1
    return when(
        is_direction & (best_score == 0), WEIGHT_GRID.index(DEFAULT_WEIGHTS)
    ).otherwise(best_index)


def _weights(index: Column) -> list[Column]:
    weight_arrays = (
        F.expr(f"array({', '.join(map(str, units))})") for units in zip(*WEIGHT_GRID)
    )
    return [
        (get(units, index) / WEIGHT_UNITS).alias(name)
        for name, units in zip(WEIGHT_COLUMNS, weight_arrays)
    ]


def find_best_weights(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the best ``w1`` to ``w3`` over all member rows, with ``n_rows`` and ``score``, per key and target."""
    best_index = col("winner")
    return (
        _score_weight_grid(rows, keys)
        .withColumn("winner", _best_candidate_index())
        .select(
            *keys,
            "target",
            "n_rows",
            *_weights(best_index),
            get("scores", best_index).alias("score"),
        )
    )


def evaluate_holdout_blends(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select weights on the member rows whose ``split`` is ``validate`` and evaluate them on the ``test`` split.

    Returns ``n_validate``, ``n_test``, the weights, ``blend_score`` and each ``score_<member>`` per key and target.
    """

    def value_for_split(split: str, value: Column) -> Column:
        return F.max(when(col("split") == split, value))

    best_index = col("winner")
    return (
        _score_weight_grid(rows, [*keys, "split"])
        .withColumn("winner", _best_candidate_index())
        .groupBy(*keys, "target")
        .agg(
            value_for_split(VALIDATE, col("n_rows")).alias("n_validate"),
            value_for_split(TEST, col("n_rows")).alias("n_test"),
            value_for_split(VALIDATE, best_index).alias("winner"),
            *(
                value_for_split(TEST, col(name)).alias(name)
                for name in ("scores", *(f"score_{m}" for m in MEMBERS))
            ),
        )
        .select(
            "*", *_weights(best_index), get("scores", best_index).alias("blend_score")
        )
        .drop("winner", "scores")
    )


def compute_lift_over_first_member(folds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average :func:`evaluate_holdout_blends` over folds. ``lift_pct`` is positive where the blend beats member 1."""
    change = percent_change(col("blend_score"), col("base_score"))
    return (
        folds.groupBy(*keys, "target")
        .agg(
            count("*").cast("int").alias("n_folds"),
            *(avg(weight).alias(f"mean_{weight}") for weight in WEIGHT_COLUMNS),
            avg("score_1").alias("base_score"),
            avg("blend_score").alias("blend_score"),
        )
        .withColumn(
            "lift_pct", when(col("target") == "direction", change).otherwise(-change)
        )
    )


def build_monthly_folds(complete_days: DataFrame) -> DataFrame:
    """Build member rows for walk-forward validation from the output of :func:`filter_complete_days`.

    Each series has one fold per calendar month after its first. That month is the test set, and the latest 20% of
    the preceding days are the validation set. Each day is replicated only to the folds that use it.
    """
    window = date_window("series_id")
    month = month_start("trade_date")
    n_before = col("n_before")

    def assign_split(fold: Column) -> Column:
        is_validation = (n_before >= fit_size(fold["n_before"])) & (
            n_before < fold["n_before"]
        )
        split = when(fold["month"] == col("month"), TEST).when(is_validation, VALIDATE)
        return when(
            split.isNotNull(), struct(fold["month"].alias("fold"), split.alias("split"))
        )

    fold_start = when(col("opens_fold"), struct("month", "n_before"))
    return (
        complete_days.withColumns(
            {
                "month": month,
                "n_before": row_number().over(window) - 1,
                "opens_fold": lag("trade_date").over(window) < month,
            }
        )
        .withColumn(
            "folds", collect_list(fold_start).over(Window.partitionBy("series_id"))
        )
        .select("*", inline(array_compact(transform("folds", assign_split))))
        .select("series_id", "fold", "split", explode_targets())
    )
