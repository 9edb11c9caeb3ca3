"""Backtest stored models and write the source tables for the diagnostic charts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, lit, struct

from dawncast.functions.rows import alias_columns
from dawncast.jobs.prepare import read_bucketed_training_rows, read_training_rows
from dawncast.market import RANGE_TARGETS, SERIES_DAY_KEY
from dawncast.models.forest import MODEL_NAMES, Forest, with_predictions
from dawncast.operators import diagnostics, metrics, statistics
from dawncast.operators.scoring import SERIES_MEMBER_KEY, scored_training_rows
from dawncast.session import enable_copartitioned_joins
from dawncast.sources import tables
from dawncast.sources.store import Store, get_column_names

# In-sample metrics greatly overstate model performance, so reports are labelled with the sample type.
IN_SAMPLE = "in-sample"
OUT_OF_SAMPLE = "out-of-sample"
UNKNOWN_SAMPLE = "unknown"


def score_rows(training_df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Score training rows with the production models."""
    return scored_training_rows(with_predictions(training_df, forests)).select(
        get_column_names(tables.SCORED_ROWS)
    )


def _group_metrics_by_model(results: DataFrame, sample_type: str) -> DataFrame:
    def build_range_struct(target: str) -> Column:
        fields = {
            name.removeprefix(f"{target}_"): name
            for name in results.columns
            if name.startswith(f"{target}_")
        }
        return struct(*alias_columns(fields)).alias(MODEL_NAMES[target])

    direction_struct = struct(*metrics.direction_quality(), "auc").alias(
        MODEL_NAMES["direction"]
    )
    sample_col = lit(sample_type).alias("sample")
    return results.select(
        "series_id",
        sample_col,
        "n_rows",
        *map(build_range_struct, RANGE_TARGETS),
        direction_struct,
    )


def run_backtest(
    store: Store, forests: Mapping[str, Forest], sample_type: str = UNKNOWN_SAMPLE
) -> DataFrame:
    """Score all stored history and return backtest metrics per series.

    Writes ``scored_rows``, ``backtest_results``, ``backtest_metrics`` (the same results as JSON, grouped by model) and
    ``backtest_confidence``. ``sample_type`` labels the evaluation as in-sample, out-of-sample or unknown.
    """
    predictions = score_rows(read_bucketed_training_rows(store), forests)
    with enable_copartitioned_joins(store.spark):
        store.write(
            tables.SCORED_ROWS,
            predictions,
            store.bucket_count(tables.FEATURE_TABLE),
            grouped=True,
        )
    scored = store.read_grouped(tables.SCORED_ROWS)
    overall = metrics.backtest_metrics(scored)
    by_threshold = metrics.accuracy_by_threshold(scored, ["series_id"])
    results = store.report_all(
        {"backtest_results": overall, "backtest_confidence": by_threshold}
    )["backtest_results"]
    store.report(
        "backtest_metrics", _group_metrics_by_model(results, sample_type), format="json"
    )
    return results


def compare_samples(store: Store, forests: Mapping[str, Forest]) -> DataFrame:
    """Compare in-sample (final model) and out-of-sample (fold model) metrics per series on walk-forward test dates."""
    out_of_sample = store.read(tables.WALK_FORWARD_ROWS).withColumn(
        "sample", lit(OUT_OF_SAMPLE)
    )
    test_df = read_training_rows(store).join(
        out_of_sample, list(SERIES_DAY_KEY), "left_semi"
    )
    in_sample = score_rows(test_df, forests).withColumn("sample", lit(IN_SAMPLE))
    return metrics.backtest_metrics(
        in_sample.unionByName(out_of_sample, allowMissingColumns=True),
        ["series_id", "sample"],
    )


def write_diagnostics_report(store: Store) -> DataFrame:
    """Overwrite the eight chart tables, then read them back and return their row and series counts."""
    scored = store.read(tables.SCORED_MEMBER_ROWS)
    training_df = read_bucketed_training_rows(store)
    reports = {
        "recent_fit": diagnostics.recent_fit(scored, SERIES_MEMBER_KEY),
        "direction_metrics": metrics.direction_metrics(scored, SERIES_MEMBER_KEY),
        "probability_histogram": diagnostics.probability_histogram(
            scored, ["member_no"]
        ),
        "accuracy_by_confidence_bin": metrics.accuracy_by_confidence_bin(
            scored, SERIES_MEMBER_KEY
        ),
        "cumulative_accuracy": metrics.cumulative_accuracy(scored, SERIES_MEMBER_KEY),
        "feature_correlation": statistics.feature_correlations(
            store.read_grouped(tables.FEATURE_TABLE)
        ),
        "target_correlation": statistics.target_correlations(training_df),
        "residual_histogram": diagnostics.residual_histogram(scored, ["member_no"]),
    }

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        n_series = (
            count_distinct("series_id")
            if "series_id" in df.columns
            else lit(None).cast("bigint")
        )
        return df.agg(
            lit(name).alias("report_table"),
            count("*").alias("n_rows"),
            n_series.alias("n_series"),
        )

    with enable_copartitioned_joins(store.spark):
        stored_reports = store.report_all(reports)
    return reduce(
        DataFrame.union,
        (summarise_table(name, df) for name, df in stored_reports.items()),
    )
