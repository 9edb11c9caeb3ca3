"""Read and write a directory of plain Parquet, CSV and JSON tables on any file system that Spark supports."""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dawncast.session import (
    PARQUET_OPTIONS,
    resolve_hadoop_path,
    new_scratch_path,
    enable_shuffle_cleanup,
    run_concurrently,
)
from dawncast.sources.buckets import bucket_of, count_behind
from dawncast.sources.tables import Ledger, Table

log = logging.getLogger(__name__)

BATCH_BYTES = 1 << 30

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        **_TIMESTAMP_OPTIONS,
    },
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST", **_TIMESTAMP_OPTIONS},
}
# Higher compression levels spend time searching for repeated sequences, which are rare in numeric data.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Captures the bucket number in the directory name and the bucket id that Spark puts in the file name.
_BUCKET_FILE_PATTERN = re.compile(r"/bucket=(\d+)/part-[^/_]+_(\d+)\.[^/_]+$")


class MissingTableError(FileNotFoundError):
    """Raised when a job requires a table that has not been written."""


def get_column_names(table: Table | Ledger) -> list[str]:
    """Return the table's column names in schema order."""
    return StructType.fromDDL(table.schema).names


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as settings or fold boundaries."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


class Store:
    """Reads and writes :class:`Table` objects under ``folder``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        if not folder:
            log.info(
                "No folder was given, so tables go to %s, where no later run will look for them.",
                self.folder,
            )

    def inner(self, name: str) -> "Store":
        """Return a store rooted at the given subdirectory."""
        return Store(self.spark, f"{self.folder}/{name}")

    def path(self, table: Table) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{self.folder}/{table.name}.{table.format}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists. An empty directory left by a failed write does not count."""
        file_system, path = self._locate(table)
        if file_system.isFile(path) or self.is_marked(table, "SUCCESS"):
            return True
        return bool(file_system.globStatus(self._locate(table, "[^_.]*")[1]))

    def is_marked(self, table: Table, marker: str) -> bool:
        """Return whether the table's directory contains the given marker file; see :meth:`mark`."""
        return self._exists(table, f"_{marker}")

    def mark(self, table: Table, marker: str) -> None:
        """Create an empty marker file in the table's directory. Readers ignore it, and an overwrite removes it."""
        file_system, path = self._locate(table, f"_{marker}")
        file_system.create(path).close()

    def require(self, table: Table) -> None:
        """Raise :class:`MissingTableError`, naming the job to run, if the table does not exist."""
        if not self.has(table):
            raise self._missing(table)

    def read(
        self, table: Table, partition_dirs: Sequence[str] | None = None, **options: Any
    ) -> DataFrame:
        """Read the table with its declared schema. If ``partition_dirs`` is given, only those are listed and read."""
        self.require(table)
        if partition_dirs is not None and not partition_dirs:
            return create_small_dataframe(self.spark, [], table.schema)
        root = self.path(table)
        reader = self.spark.read.schema(table.schema)
        paths = (
            root
            if partition_dirs is None
            else [f"{root}/{directory}" for directory in partition_dirs]
        )
        options |= _FORMAT_OPTIONS.get(table.format, {}) | (
            {"basePath": root} if partition_dirs else {}
        )
        df = reader.load(paths, table.format, **options)
        return (
            df.select(get_column_names(table))
            if table.partition_by or table.bucket_by
            else df
        )

    def read_grouped(self, table: Table) -> DataFrame:
        """Read a bucketed, unpartitioned table with one bucket per task, avoiding shuffles on the bucket key.

        Spark derives the bucket id from the file name. If any name does not match, fall back to repartitioning.
        """
        df = self.read(table)
        n_buckets = self.bucket_count(table)
        matches = [_BUCKET_FILE_PATTERN.search(file) for file in df.inputFiles()]
        if not matches or not all(
            match and int(match[1]) == n_buckets + int(match[2]) for match in matches
        ):
            return (
                df.repartition(n_buckets, table.bucket_by)
                if n_buckets > 1
                else df.repartition(table.bucket_by)
            )
        location = self._qualified_path(table).replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({table.schema}) USING {table.format} OPTIONS (recursiveFileLookup 'true') "
                f"CLUSTERED BY ({table.bucket_by}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name).select(get_column_names(table))

    def read_or_empty(self, table: Table, warn: bool = True) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing."""
        if self.has(table):
            return self.read(table)
        if warn:
            log.warning(
                "There is no table at %s; going on as if it were empty.",
                self.path(table),
            )
        return create_small_dataframe(self.spark, [], table.schema)

    def partitions(self, table: Table) -> list[str]:
        """List the table's existing partition values as strings."""
        return self._folder_values(table, f"{table.partition_by}=*")

    def buckets(self, table: Table, partition: object = None) -> list[int]:
        """List the existing bucket numbers, within ``partition`` if the table is partitioned."""
        partition_prefix = (
            f"{table.partition_by}={partition}/" if table.partition_by else ""
        )
        return list(map(int, self._folder_values(table, f"{partition_prefix}bucket=*")))

    def bucket_count(self, table: Table) -> int:
        """Return the number of buckets an unpartitioned table was written with, including empty ones."""
        return count_behind(max(self.buckets(table), default=1))

    def stream(self, table: Table, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the table's existing and new files as a stream. Its directory must exist but may be empty.

        Each micro-batch reads up to ``batch_bytes``, but at least one file, so a backlog is processed incrementally.
        """
        if not self._exists(table):
            raise self._missing(table)
        options = _FORMAT_OPTIONS.get(table.format, {}) | {
            "maxBytesPerTrigger": batch_bytes
        }
        reader = self.spark.readStream.schema(table.schema).options(**options)
        # The file source accepts only directories and globs. This glob matches a single file or a directory.
        return reader.load(
            f"{self.folder}/{{{table.name}.{table.format}}}", table.format
        )

    def write(
        self, table: Table, df: DataFrame, n_buckets: int = 1, grouped: bool = False
    ) -> DataFrame:
        """Overwrite the table with the declared columns of ``df``, then read it back and return it.

        Set ``grouped`` to skip the shuffle when ``df`` is already partitioned by the table's first key.
        """
        df = df if grouped else _repartition_for_write(table, df, n_buckets)
        self._save(
            table, df, n_buckets, mode="overwrite", partitionOverwriteMode="static"
        )
        return self.read(table)

    def report(self, name: str, df: DataFrame, **layout: Any) -> DataFrame:
        """Overwrite a report table that no other job depends on, and read it back with the schema of ``df``."""
        schema = ", ".join(f"{column} {sql_type}" for column, sql_type in df.dtypes)
        return self.write(Table(name, schema, **layout), df)

    def report_all(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several :meth:`report` tables concurrently."""
        return dict(
            zip(
                reports,
                run_concurrently(
                    self.spark,
                    [partial(self.report, *item) for item in reports.items()],
                ),
            )
        )

    def append(
        self, table: Table, df: DataFrame, n_buckets: int = 1, grouped: bool = False
    ) -> None:
        """Append ``df`` to the table. See :meth:`write` for ``grouped``."""
        self._save(
            table,
            df if grouped else _repartition_for_write(table, df, n_buckets),
            n_buckets,
            mode="append",
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, n_buckets: int = 1
    ) -> None:
        """Overwrite only the partitions or buckets present in ``df``. This operation is idempotent."""
        df = _repartition_for_write(table, df, n_buckets)
        self._save(
            table, df, n_buckets, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def replace_buckets(
        self, table: Table, df: DataFrame, buckets: Collection[int]
    ) -> None:
        """Overwrite only the given ``buckets`` with their rows from ``df``, truncating any that receive no rows."""
        if not buckets:
            return
        n_buckets = count_behind(min(buckets))
        bucket = bucket_of(table.bucket_by, n_buckets)
        df = df.where(bucket.isin(*buckets))
        self.replace_partitions(table, df, n_buckets)
        for empty_bucket in set(buckets).difference(
            number for (number,) in df.select(bucket).distinct().collect()
        ):
            empty_df = create_small_dataframe(self.spark, [], table.schema)
            empty_df.write.save(
                f"{self.path(table)}/bucket={empty_bucket}",
                table.format,
                mode="overwrite",
            )

    def add_record(self, table: Table, record: Mapping[str, Any]) -> None:
        """Atomically append one record to a JSON table as a numbered file, without running a Spark job."""
        file_system, temp_path = self._locate(table, f"_{uuid.uuid4().hex}")
        with closing(file_system.create(temp_path)) as file:
            file.write(f"{json.dumps(record, default=str)}\n".encode())
        if not file_system.rename(
            temp_path,
            self._locate(table, _record_file_name(self._n_records(table) + 1))[1],
        ):
            raise OSError(
                f"Could not add a record to {self.path(table)}. Is another job writing there?"
            )

    def last_record(
        self, table: Table, predicate: Callable[[dict], bool] | None = None
    ) -> dict[str, Any] | None:
        """Return the latest record written by :meth:`add_record`, with dates as strings, or None if there is none.

        With a ``predicate``, binary search for the last matching record. All matching records must precede all others.
        """
        record_no = self._n_records(table)
        if predicate:
            record_no = bisect_left(
                range(1, record_no + 1),
                True,
                key=lambda n: not predicate(self._record(table, n)),
            )
        return self._record(table, record_no) if record_no else None

    def _record(self, table: Table, record_no: int) -> dict[str, Any]:
        file_system, path = self._locate(table, _record_file_name(record_no))
        with closing(file_system.open(path)) as file:
            return json.loads(file.readAllBytes())

    def _n_records(self, table: Table) -> int:
        """Count the records. They are numbered consecutively, so an exponential search avoids listing them all."""
        upper = 1
        while self._exists(table, _record_file_name(upper)):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda n: not self._exists(table, _record_file_name(n)),
        )

    def _save(
        self, table: Table, df: DataFrame, n_buckets: int, **options: str
    ) -> None:
        writer = self._writer(table, df, n_buckets)
        with enable_shuffle_cleanup(self.spark):
            if _has_bucket_files(table):
                with self._catalog_entry() as name:
                    writer.saveAsTable(
                        name, path=self._qualified_path(table), **options
                    )
            else:
                writer.save(self.path(table), **options)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary name for an external table, and drop the table on exit.

        Spark supports bucketing only for catalog tables. Dropping an external table leaves its files intact.
        """
        name = f"dawncast_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _qualified_path(self, table: Table) -> str:
        """Return the fully qualified table path. The catalog would resolve a relative path against the warehouse."""
        file_system, path = self._locate(table)
        return file_system.makeQualified(path).toString()

    def _writer(self, table: Table, df: DataFrame, n_buckets: int) -> DataFrameWriter:
        df, partition_columns = _with_partition_columns(table, df, n_buckets)
        if table.order and not _has_bucket_files(table):
            df = df.sortWithinPartitions(*partition_columns, *table.order)
        page_options = (
            {"parquet.page.row.count.limit": table.page_rows} if table.page_rows else {}
        )
        writer = df.write.format(table.format).options(
            **_FORMAT_OPTIONS.get(table.format, {}), **page_options
        )
        if _has_bucket_files(table):
            writer = writer.bucketBy(n_buckets, table.bucket_by).sortBy(
                *(table.order or [table.bucket_by])
            )
        return (writer.options(**_GZIP_OPTIONS) if table.gzip else writer).partitionBy(
            partition_columns
        )

    def _folder_values(self, table: Table, pattern: str) -> list[str]:
        """Return the value after the last ``=`` in each matching path, fetching all paths in a single JVM call."""
        file_system, path = self._locate(table, pattern)
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.globStatus(path))
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return re.findall(
            rf"/{path.getName().removesuffix('*')}([^/,]+)(?:,|}}$)", listing
        )

    def _missing(self, table: Table) -> MissingTableError:
        hint = f" Run {table.made_by} first." if table.made_by else ""
        return MissingTableError(
            f"The table '{table.name}' is missing at {self.path(table)}.{hint}"
        )

    def _exists(self, table: Table, subpath: str = "") -> bool:
        file_system, path = self._locate(table, subpath)
        return file_system.exists(path)

    def _locate(self, table: Table, subpath: str = "") -> tuple[Any, Any]:
        """Return the Hadoop file system and path of a table, or of ``subpath`` within its directory."""
        return resolve_hadoop_path(self.spark, f"{self.path(table)}/{subpath}")


def _has_bucket_files(table: Table) -> bool:
    """Return whether the table uses native Spark bucketing.

    Partitioned tables have a separate bucket count per partition, which Spark does not support.
    """
    return bool(table.bucket_by) and not table.partition_by


def _with_partition_columns(
    table: Table, df: DataFrame, n_buckets: int
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with its declared columns (plus ``bucket`` if bucketed), and the partition column names."""
    df = df.select(get_column_names(table))
    partition_columns = [table.partition_by] if table.partition_by else []
    if table.bucket_by:
        df = df.withColumn("bucket", bucket_of(table.bucket_by, n_buckets))
        partition_columns.append("bucket")
    return df, partition_columns


def _repartition_for_write(table: Table, df: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition ``df`` so that rows belonging to the same output file are written by the same task."""
    df, partition_columns = _with_partition_columns(table, df, n_buckets)
    if partition_columns:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        return df.hint("rebalance", *partition_columns)
    return df.repartition(table.order[0]) if table.order else df


def _record_file_name(record_no: int) -> str:
    return f"record-{record_no:08d}.json"
