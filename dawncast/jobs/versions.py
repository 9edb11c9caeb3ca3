"""A folder-based model registry with self-contained versions, an active version pointer and rollback.

The folder contains ``version-1``, ``version-2`` and so on. Each holds the tree models, the sequence model and its
scaler, the per-series ARIMA orders, and a metadata record with the feature order. A version is committed by a final
write that marks its record ``finished``. Until then nothing uses it, and the next publish reuses its number.
Committed versions are immutable.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from dawncast.market import FEATURES
from dawncast.models import InvalidModelError
from dawncast.models.ensemble import HYBRID_MEMBER
from dawncast.models.forest import HYBRID_MODEL, MODEL_NAMES, load_production_models
from dawncast.models.sequence import load_latest_model
from dawncast.session import run_concurrently
from dawncast.sources import tables
from dawncast.sources.store import MissingTableError, Store, create_small_dataframe
from dawncast.sources.tables import VERSION_IN_USE, VERSION_RECORDS

_MODEL_TABLES = (tables.STORED_TREES, tables.SEQUENCE_MODELS, tables.ARIMA_ORDERS)


class Judges(NamedTuple):
    """Models to publish, each matching its table's schema. Anything not replaced is carried over from the base version.

    Trees are upserted by model name and ARIMA orders by series. The sequence model with the highest id replaces the
    existing one.
    """

    trees: DataFrame | None = None
    sequence_models: DataFrame | None = None
    arima_orders: DataFrame | None = None

    @classmethod
    def found_in(cls, source: Store) -> "Judges":
        """Load the models in ``source``, whether written by a training job or supplied with the series data."""
        trees, sequence_models, orders = (
            source.read(table) if source.has(table) else None for table in _MODEL_TABLES
        )
        if source.has(tables.ENSEMBLE_TREES):
            hybrid_trees = source.read(tables.ENSEMBLE_TREES).filter(
                col("model_name") == HYBRID_MEMBER
            )
            trees = _upsert(
                hybrid_trees.withColumn("model_name", lit(HYBRID_MODEL)),
                trees,
                "model_name",
            )
        if orders is None and source.has(tables.SERIES_SETUP):
            orders = (
                source.read(tables.SERIES_SETUP)
                .select("series_id", "arima_order")
                .dropna()
            )
        return cls(trees, sequence_models, orders)


class ModelRegistry(Store):
    """A store of model versions. Supports a single writer and any number of concurrent readers."""

    def version(self, version_no: int) -> Store:
        """Return the store for a version, whether or not it is committed."""
        return self.inner(f"version-{version_no}")

    def n_versions(self) -> int:
        """Return the number of committed versions."""
        return self._position()[1]

    def number_in_use(self) -> int:
        """Return the active version number, set by the latest publish or rollback, or 0 if there is none."""
        return self._position()[0]

    def in_use(self) -> Store:
        """Return the store for the active version."""
        if not (version_no := self.number_in_use()):
            raise self._missing(VERSION_IN_USE)
        return self.version(version_no)

    def history(self) -> DataFrame:
        """Return the metadata of every committed version, with ``in_use`` flagging the active one."""
        versions_df = create_small_dataframe(
            self.spark, self._records(), VERSION_RECORDS.schema
        ).drop("finished")
        return versions_df.withColumn(
            "in_use", col("version_no") == self.number_in_use()
        )

    def publish(self, models: Judges, label: str | None = None) -> int:
        """Create a new version by merging ``models`` with the active version, activate it and return its number.

        ``label`` is an idempotency key: if a committed version already has it, return that version's number and change
        nothing, so retries do not create duplicates.
        """
        matching_versions = (
            [
                record["version_no"]
                for record in self._records()
                if record["label"] == label
            ]
            if label
            else []
        )
        if matching_versions:
            return matching_versions[0]
        with self.publishing(models, label):
            return self.n_versions() + 1

    @contextmanager
    def publishing(self, models: Judges, label: str | None = None) -> Iterator[Store]:
        """Stage and validate a new version, yield it for tests and reports, then commit and activate it on success."""
        base_version_no, n_versions = self._position()
        version_no = n_versions + 1
        replaced = [name for name, df in models._asdict().items() if df is not None]
        record = {
            "version_no": version_no,
            "based_on": base_version_no or None,
            "label": label,
            "replaced": replaced,
        }
        staging_store = self.version(version_no)
        base_store = self.version(base_version_no)
        staging_store.add_record(VERSION_RECORDS, record | {"finished": False})
        _write_model_tables(
            staging_store,
            Judges(
                *(
                    base_store.read_or_empty(table, warn=False)
                    for table in _MODEL_TABLES
                )
            ),
            models,
        )
        yield staging_store
        staging_store.add_record(
            VERSION_RECORDS, record | {"finished": True, "features": FEATURES}
        )
        self.add_record(
            VERSION_IN_USE, {"version_no": version_no, "n_versions": version_no}
        )

    def roll_back(self, version_no: int | None = None) -> int:
        """Activate a committed version, by default the one that the active version is based on."""
        version_no = (
            self.in_use().last_record(VERSION_RECORDS)["based_on"]
            if version_no is None
            else version_no
        )
        n_versions = self.n_versions()
        if version_no not in range(1, n_versions + 1):
            description = (
                "earlier version"
                if version_no is None
                else f"finished version {version_no}"
            )
            raise ValueError(
                f"There is no {description} in {self.folder}, which has {n_versions}."
            )
        self.add_record(
            VERSION_IN_USE, {"version_no": version_no, "n_versions": n_versions}
        )
        return version_no

    def _position(self) -> tuple[int, int]:
        """Return the active version number and the version count.

        The pointer may be stale if a run stopped between committing a version and updating the pointer.
        """
        pointer = self.last_record(VERSION_IN_USE) or {"version_no": 0, "n_versions": 0}
        active_version_no = pointer["version_no"]
        n_versions = pointer["n_versions"]
        while (self.version(n_versions + 1).last_record(VERSION_RECORDS) or {}).get(
            "finished"
        ):
            active_version_no = n_versions = n_versions + 1
        return active_version_no, n_versions

    def _records(self) -> list[dict]:
        return [
            self.version(version_no).last_record(VERSION_RECORDS)
            for version_no in range(1, self.n_versions() + 1)
        ]


def get_active_model_store(model_store: Store) -> Store:
    """Return the active version's store if ``model_store`` is versioned, otherwise ``model_store`` itself."""
    registry = ModelRegistry(model_store.spark, model_store.folder)
    if version_no := registry.number_in_use():
        model_store = registry.version(version_no)
    if record := model_store.last_record(VERSION_RECORDS):
        if not record["finished"]:
            raise MissingTableError(
                f"The version in {model_store.folder} is unfinished. Run its publication again."
            )
        if unknown_features := [
            feature for feature in record["features"] if feature not in FEATURES
        ]:
            raise InvalidModelError(
                f"The version in {model_store.folder} needs other features: {', '.join(unknown_features)}."
            )
    return model_store


def with_arima_orders(setup_df: DataFrame, model_store: Store) -> DataFrame:
    """Join the ARIMA orders in ``model_store`` onto the series setup.

    Series without a stored order fall back to their order in ``setup_df``, unless the store is a registry version.
    """
    orders_df = model_store.read_or_empty(tables.ARIMA_ORDERS, warn=False).toDF(
        "series_id", "chosen"
    )
    order = (
        col("chosen")
        if model_store.has(VERSION_RECORDS)
        else coalesce("chosen", "arima_order")
    )
    return (
        setup_df.join(orders_df, "series_id", "left")
        .withColumn("arima_order", order)
        .drop("chosen")
    )


def _upsert(
    existing_df: DataFrame, updates_df: DataFrame | None, key: str
) -> DataFrame:
    return (
        existing_df
        if updates_df is None
        else existing_df.join(updates_df, key, "left_anti").unionByName(
            updates_df.select(existing_df.columns)
        )
    )


def _write_model_tables(
    staging_store: Store, existing: Judges, updates: Judges
) -> None:
    """Write all three model tables, even if empty, to overwrite any data left by an aborted publish."""
    trees = _upsert(existing.trees, updates.trees, "model_name")
    trees = trees.filter(col("model_name").isin(*MODEL_NAMES.values(), HYBRID_MODEL))
    has_sequence_update = (
        updates.sequence_models is not None
        and load_latest_model(updates.sequence_models) is not None
    )
    sequence_model = (
        (updates if has_sequence_update else existing)
        .sequence_models.orderBy(desc("model_id"))
        .limit(1)
    )

    def write_trees() -> None:
        # Loading validates the models and their size, so it is safe to collect and renumber them on the driver.
        load_production_models(trees)
        sorted_trees = trees.toArrow().sort_by(
            [("model_name", "ascending"), ("tree_id", "ascending")]
        )
        renumbered = sorted_trees.drop_columns("tree_id").append_column(
            "tree_id", [range(1, len(sorted_trees) + 1)]
        )
        staging_store.write(
            tables.STORED_TREES,
            staging_store.spark.createDataFrame(renumbered).coalesce(1),
        )

    writes = [
        write_trees,
        lambda: staging_store.write(tables.SEQUENCE_MODELS, sequence_model),
        lambda: staging_store.write(
            tables.ARIMA_ORDERS,
            _upsert(existing.arima_orders, updates.arima_orders, "series_id"),
        ),
    ]
    run_concurrently(staging_store.spark, writes)
