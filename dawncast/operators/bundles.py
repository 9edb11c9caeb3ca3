"""Pack downloads into array columns to reduce shuffle size.

A shuffle costs a key and a header per row, plus eight bytes per field. Arrays avoid most of that overhead, both on
the network and in the map task's memory, which spills to disk when full.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, concat, inline, size

from dawncast.functions.compact import compact_doubles, expand_doubles
from dawncast.market import BAR_KEY

# A task buffers about this many rows (roughly 15 MB) at a time, regardless of its input split size.
ROWS_PER_BLOCK = 250_000

_TIME_COLUMNS = ("trade_date", "fetched_at")


def pack_downloads(
    downloads: DataFrame, value_columns: list[str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Pack ``value_columns`` into one row per instrument for each block of about ``rows_per_block`` rows in a task."""
    columns = [*_TIME_COLUMNS, *value_columns]

    def pack_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.concat_batches(batches).sort_by(
            [(key, "ascending") for key in BAR_KEY]
        )
        runs = pc.run_end_encode(block["instrument_id"])
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
        list_arrays = {
            column: pa.ListArray.from_arrays(offsets, block[column])
            for column in columns
        }
        return pa.record_batch({"instrument_id": runs.values} | list_arrays)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered_rows += len(batch)
            if n_buffered_rows >= rows_per_block:
                yield pack_block(buffer)
                buffer, n_buffered_rows = [], 0
        if n_buffered_rows:
            yield pack_block(buffer)

    rows = downloads.select("instrument_id", *columns)
    schema = rows.withColumns(
        {column: array(column) for column in columns}
    ).schema.simpleString()
    packed = rows.mapInArrow(pack_partition, schema)
    return packed.select(
        "instrument_id",
        *_TIME_COLUMNS,
        compact_doubles(concat(*value_columns)).alias("values"),
    )


def unpack_downloads(packed: DataFrame, value_columns: list[str]) -> DataFrame:
    """Explode :func:`pack_downloads` output back into rows without a shuffle, keeping any columns added since."""
    n_bars = size("trade_date")
    slices = {
        column: F.slice("values", i * n_bars + 1, n_bars)
        for i, column in enumerate(value_columns)
    }
    passthrough_columns = [
        column for column in packed.columns if column not in (*_TIME_COLUMNS, "values")
    ]
    return (
        packed.withColumn("values", expand_doubles(col("values")))
        .withColumns(slices)
        .select(
            *passthrough_columns, inline(arrays_zip(*_TIME_COLUMNS, *value_columns))
        )
    )
