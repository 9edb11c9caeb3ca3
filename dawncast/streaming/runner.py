"""Run a streaming query with its checkpoint stored alongside the tables it maintains."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dawncast.sources.store import Store


def run_stream(
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    store: Store,
    name: str,
    interval: str | None = None,
) -> None:
    """Call ``handler`` with each micro-batch of ``df`` and its id, resuming from the checkpoint for ``name``.

    By default, return once all available files are processed. With a trigger ``interval``, keep polling for new files.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", f"{store.folder}/{name}.checkpoint"
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
