"""A merge-on-read Parquet table with upserts whose cost scales with the size of the change, not the table.

An update writes its rows as a delta and then commits it to a journal, so readers never see a partial write.
On read, newer deltas override older deltas and the base layer. As deltas accumulate, size-tiered compaction merges
the newest layers, so each row is rewritten a logarithmic number of times. Only one process may write at a time.
"""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions.columns import column
from tillsight.operators.columns import union_by_name
from tillsight.operators.joins import LookupTable
from tillsight.runtime import create_small_table
from tillsight.sources import files
from tillsight.sources.journal import Journal

MAX_DELTAS = 8
RETENTION_SECONDS = 3600


class StoredTable:
    """A versioned table at ``path``. Superseded layers are retained for ``retention_seconds`` for active readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_deltas: int = MAX_DELTAS,
        retention_seconds: int = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.folder = path
        self._journal = Journal(spark, files.join(path, "_versions"))
        self._max_deltas = max_deltas
        self._retention_seconds = retention_seconds
        self._written: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def create(self, df: DataFrame, keys: Sequence[str]) -> "StoredTable":
        """Create or overwrite the table with ``df``. Unlike ``update``, this allows duplicate and null keys."""
        self._commit({**_empty_version(df.schema, keys), "base": self._write(df)})
        return self

    def create_if_absent(
        self, schema: StructType, keys: Sequence[str]
    ) -> "StoredTable":
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(_empty_version(schema, keys))
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later updates."""
        return self._rows(self._journal.require_latest())

    def update(self, df: DataFrame, touched: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all stored rows with a matching key. Keys must be unique and non-null.

        If given, ``touched`` must contain every key in ``df``. Any other keys it contains are deleted from the table.
        """
        version = self._journal.require_latest()
        delta_df = df.withColumn("_present", F.lit(True))
        if touched is not None:
            delta_df = touched.join(delta_df, version["keys"], "left")
        layer = self._write(
            delta_df.select(*map(column, _version_schema(version).names), "_present")
        )
        version = {**version, "deltas": [*version["deltas"], layer]}
        self._commit(
            self._compacted(version)
            if len(version["deltas"]) > self._max_deltas
            else version
        )

    def locations(self) -> list[str]:
        """Return the paths of the current layers, oldest first."""
        return [
            files.join(self.folder, layer["name"])
            for layer in _version_layers(self._journal.require_latest())
        ]

    def superseded(self) -> list[str]:
        """Return the data directories no longer in use. Those from earlier runs must be cleaned up manually."""
        data_paths = (
            files.join(self.folder, name)
            for name in files.list_matching_names(self.spark, self.folder, "data-*")
        )
        return sorted(set(data_paths) - set(self.locations()))

    def _rows(self, version: dict) -> DataFrame:
        schema = _version_schema(version)
        keys = version["keys"]
        deltas = version["deltas"]
        dfs = (
            [self._latest(version, deltas).filter("_present").drop("_present")]
            if deltas
            else []
        )
        if version["base"]:
            base_df = self._scan(version["base"], schema)
            dfs.append(
                LookupTable(self._changes(version, deltas).select(*keys), keys).others(
                    base_df
                )
                if deltas
                else base_df
            )
        return union_by_name(dfs) if dfs else create_small_table(self.spark, [], schema)

    def _changes(self, version: dict, deltas: Sequence[dict]) -> DataFrame:
        schema = _version_schema(version).add("_present", "boolean")
        return union_by_name(
            self._scan(layer, schema).withColumn("_layer", F.lit(i))
            for i, layer in enumerate(deltas)
        )

    def _latest(self, version: dict, deltas: Sequence[dict]) -> DataFrame:
        changes_df = self._changes(version, deltas)
        if len(deltas) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*version["keys"]).orderBy(F.desc("_layer"))
            )
            changes_df = changes_df.withColumn("_layer", recency_rank).filter(
                F.col("_layer") == 1
            )
        return changes_df.drop("_layer")

    def _compacted(self, version: dict) -> dict:
        """Compact from the oldest layer no larger than all newer layers combined, falling back to the last two."""
        layers = _version_layers(version)
        sizes = [layer["bytes"] for layer in layers]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        if start <= 0:
            return {**version, "base": self._write(self._rows(version)), "deltas": []}
        retained_deltas = [
            layer for layer in layers[:start] if layer in version["deltas"]
        ]
        return {
            **version,
            "deltas": [
                *retained_deltas,
                self._write(self._latest(version, layers[start:])),
            ],
        }

    def _scan(self, layer: dict, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.escape_glob(files.join(self.folder, layer["name"]))
        )

    def _write(self, df: DataFrame) -> dict:
        name = f"data-{uuid.uuid4().hex}"
        df.write.parquet(files.join(self.folder, name))
        self._written.add(name)
        return {
            "name": name,
            "bytes": files.size(self.spark, files.join(self.folder, name)),
        }

    def _commit(self, version: dict) -> None:
        """Commit a version, then delete superseded layers written by this instance whose retention has expired."""
        self._journal.append(version)
        now = time.monotonic()
        for name in self._written - {
            layer["name"] for layer in _version_layers(version)
        }:
            if (
                now - self._superseded_at.setdefault(name, now)
                >= self._retention_seconds
            ):
                files.remove(self.spark, files.join(self.folder, name))
                self._written.remove(name)
                del self._superseded_at[name]


def _empty_version(schema: StructType, keys: Sequence[str]) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "keys": list(keys),
        "base": None,
        "deltas": [],
    }


def _version_schema(version: dict) -> StructType:
    return StructType.fromJson(version["schema"])


def _version_layers(version: dict) -> list[dict]:
    return (
        [version["base"], *version["deltas"]] if version["base"] else version["deltas"]
    )
