"""Compare two model versions on the same dates, and roll back a release that regressed.

Both versions score every row in one pass, using the direction model that would serve each series. Series share
overseas instruments, so same-day errors are correlated and series are not independent samples. The significance
test therefore uses one mean loss difference per day (Diebold and Mariano, 1995).
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    sqrt,
    stddev_samp,
    when,
)

from dawncast.functions.numeric import sigmoid
from dawncast.functions.rows import stack_cases
from dawncast.jobs.train import production_models
from dawncast.jobs.versions import Judges, ModelRegistry, get_active_model_store
from dawncast.market import SERIES_DAY_KEY, TARGET_COLUMNS
from dawncast.models.forest import HYBRID_MODEL, MODEL_NAMES, Forest, model_scores
from dawncast.sources.store import Store
from dawncast.sources.tables import STORED_TREES, VERSION_RECORDS

BETTER = "better"
WORSE = "worse"
UNDECIDED = "undecided"
MIN_DAYS = 20
STANDARD_ERRORS = 2.0


def compute_paired_losses(
    training_df: DataFrame,
    setup: DataFrame,
    base_forests: Mapping[str, Forest],
    new_forests: Mapping[str, Forest],
) -> DataFrame:
    """Compute ``base_loss`` and ``new_loss`` per row and ``target``: absolute error, or 0-1 loss for direction.

    Series missing from ``setup`` are excluded because they are never forecast.
    """
    versions = {"base": base_forests, "new": new_forests}

    def compute_loss(version: str, target: str) -> Column:
        score = col("scores")[f"{version}_{MODEL_NAMES[target]}"]
        if target != "direction":
            return F.abs(col(TARGET_COLUMNS[target]) - score)
        if HYBRID_MODEL in versions[version]:
            score = when(col("legacy_mode"), score).otherwise(
                col("scores")[f"{version}_{HYBRID_MODEL}"]
            )
        return ((sigmoid(score) > 0.5).cast("int") != col("direction")).cast("double")

    forests = {
        f"{version}_{name}": forest
        for version, models in versions.items()
        for name, forest in models.items()
    }
    losses = {
        target: {
            f"{version}_loss": compute_loss(version, target) for version in versions
        }
        for target in MODEL_NAMES
    }
    return (
        training_df.join(setup.select("series_id", "legacy_mode"), "series_id")
        .withColumn("scores", model_scores(forests))
        .select(*SERIES_DAY_KEY, stack_cases("target", losses))
    )


def aggregate_losses(losses: DataFrame) -> DataFrame:
    """Compute mean losses by target and series (null date) and by target and date (null series) in one pass."""
    return losses.groupingSets(
        [["target", key] for key in SERIES_DAY_KEY], "target", *SERIES_DAY_KEY
    ).agg(
        count("*").alias("n_rows"),
        avg("base_loss").alias("base_loss"),
        avg("new_loss").alias("new_loss"),
        count_if(col("new_loss") < col("base_loss")).alias("n_better"),
        count_if(col("new_loss") > col("base_loss")).alias("n_worse"),
    )


def assess_pooled_significance(daily_losses: DataFrame) -> DataFrame:
    """Return each target's mean daily loss difference (``pooled_change``), ``standard_error`` and ``verdict``.

    The verdict is undecided with fewer than ``MIN_DAYS`` days, or if the mean is within ``STANDARD_ERRORS`` of zero.
    """
    loss_diff = col("new_loss") - col("base_loss")
    mean_diff = avg(loss_diff)
    std_error = stddev_samp(loss_diff) / sqrt(count("*"))
    is_significant = (count("*") >= MIN_DAYS) & (
        F.abs(mean_diff) > STANDARD_ERRORS * std_error
    )
    verdict = when(
        is_significant, when(mean_diff > 0, WORSE).otherwise(BETTER)
    ).otherwise(UNDECIDED)
    return daily_losses.groupBy("target").agg(
        mean_diff.alias("pooled_change"),
        std_error.alias("standard_error"),
        verdict.alias("verdict"),
    )


def compare_versions(
    registry: ModelRegistry,
    training_df: DataFrame,
    setup: DataFrame,
    output: Store,
    version_no: int | None = None,
    base_no: int | None = None,
    start_date: date | None = None,
    roll_back: bool = False,
) -> DataFrame:
    """Return per-series :func:`aggregate_losses` for two versions, joined to :func:`assess_pooled_significance`.

    By default, the active version is compared with its parent. In-sample metrics are optimistic, so ``start_date``
    should fall after the training period. Writes ``version_losses`` and ``version_verdicts``.

    With ``roll_back``, the base version is restored if the new version is active, worse for at least one target and
    better for none. Pass ``version_no`` explicitly so that a retry cannot roll back twice.
    """
    new_store = (
        registry.in_use()
        if version_no is None
        else get_active_model_store(registry.version(version_no))
    )
    new_forests = production_models(new_store)
    version_record = new_store.last_record(VERSION_RECORDS)
    if (base_no := base_no or version_record["based_on"]) is None:
        raise ValueError(
            f"The version in {new_store.folder} was made from no other. Name one to compare it with."
        )
    base_forests = production_models(get_active_model_store(registry.version(base_no)))
    eval_df = (
        training_df.filter(col("trade_date") >= start_date)
        if start_date
        else training_df
    )
    losses = output.report(
        "version_losses",
        aggregate_losses(
            compute_paired_losses(eval_df, setup, base_forests, new_forests)
        ),
    )
    verdicts = output.report(
        "version_verdicts",
        assess_pooled_significance(losses.filter(isnotnull("trade_date"))),
    )
    if roll_back and registry.number_in_use() == version_record["version_no"]:
        if {row.verdict for row in verdicts.collect()} - {UNDECIDED} == {WORSE}:
            registry.roll_back(base_no)
    return (
        losses.filter(isnotnull("series_id"))
        .drop("trade_date")
        .join(verdicts, "target")
    )


def publish_hybrid_last(inputs: Store, registry: ModelRegistry) -> None:
    """Publish the base models from ``inputs``, then the hybrid direction model. Reruns create no new versions."""
    trees = inputs.read(STORED_TREES)
    is_hybrid = col("model_name") == HYBRID_MODEL
    registry.publish(
        Judges.found_in(inputs)._replace(trees=trees.filter(~is_hybrid)), "base models"
    )
    registry.publish(Judges(trees=trees.filter(is_hybrid)), "hybrid direction model")
