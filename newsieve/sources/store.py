"""A set of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a small versioned manifest, written last, lists the folders that make up each
table. Readers use the latest manifest, so they never see partial output, an interrupted job leaves the last
committed snapshot readable, and nothing has to be deleted or overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from newsieve.scale.joins import split_by_key_bitmap
from newsieve.scale.scratch import run_concurrently, session_settings
from newsieve.scale.sizing import looks_small, estimate_scan_bytes
from newsieve.sources.files import Location, SharedPath

# Tiered compaction: this many parts of one tier are merged into one part of the next. This keeps the part count low
# while rewriting each row only a logarithmic number of times.
_PARTS_PER_MERGE = 16
# Once a table is this many times the size of its tombstones, scan it twice with a bitmap filter to avoid shuffling it.
_SCREENED_FROM = 50
# Spark's default Parquet timestamp type has no statistics, which would prevent file skipping on time filters.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Delete the stored rows that match ``keys`` on all of its columns, and insert ``rows``.

    This is merge-on-read: only the new rows and the keys (as tombstones) are written, and readers filter out superseded
    rows. The latest parts are compacted periodically, range-sorted by ``order`` if it is given.
    """

    rows: DataFrame
    keys: DataFrame
    order: tuple[str, ...] = ()


Change = Replace | Append | Upsert


def _num_parts_to_compact(changes: int) -> int:
    """Return how many of the latest parts to compact when a table's change count reaches ``changes``."""
    return (
        0
        if changes % _PARTS_PER_MERGE
        else _PARTS_PER_MERGE - 1 + _num_parts_to_compact(changes // _PARTS_PER_MERGE)
    )


def _drop_superseded_rows(
    df: DataFrame, tombstones_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    def anti_join_tombstones(input_df: DataFrame) -> DataFrame:
        key_conditions = [
            col(f"_row.`{key}`") == col(f"_retired.`{key}`") for key in key_columns
        ]
        is_older = col("_row._version") < col("_retired._version")
        return input_df.alias("_row").join(
            tombstones_df.alias("_retired"), [*key_conditions, is_older], "left_anti"
        )

    if looks_small(tombstones_df) or estimate_scan_bytes(
        df
    ) < _SCREENED_FROM * estimate_scan_bytes(tombstones_df):
        return anti_join_tombstones(df)
    candidates_df, unmatched_df = split_by_key_bitmap(df, tombstones_df, key_columns)
    return anti_join_tombstones(candidates_df).unionByName(unmatched_df)


class TableStore:
    """The tables in a folder, as of its latest commit. Only one writer per folder is supported at a time."""

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self._commits = self.folder / "_commits"
        latest_commit = max(
            (name for name in self._commits.names() if name.endswith(".json")),
            default=None,
        )
        empty_manifest = {"version": 0, "tables": {}, "properties": {}}
        self._manifest = (
            json.loads((self._commits / latest_commit).read_text())
            if latest_commit
            else empty_manifest
        )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def properties(self) -> Mapping[str, Any]:
        """Small metadata values committed with the tables."""
        return self._manifest["properties"]

    def read(self, table: str, predicate: str = "true") -> DataFrame:
        """Read a snapshot of a table. Later commits do not affect the returned DataFrame.

        ``predicate`` is a filter on the table's upsert key columns. It is also used to prune the tombstones.
        """
        if table not in self:
            raise FileNotFoundError(f"{self.folder} has no committed table {table!r}")
        return self._live_rows(self._manifest["tables"][table], predicate)

    def _live_rows(
        self, entry: Mapping[str, Any], predicate: str = "true"
    ) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        df = self._scan(entry["parts"], schema).filter(predicate)
        if entry["retired"]:
            tombstones_df = self._scan(
                entry["retired"], StructType([schema[key] for key in entry["keys"]])
            ).filter(predicate)
            df = _drop_superseded_rows(df, tombstones_df, entry["keys"])
        return df.drop("_version")

    def read_like(
        self, table: str, template_df: DataFrame, predicate: str = "true"
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
        return self.read(table, predicate) if table in self else template_df.limit(0)

    def commit(self, changes: Mapping[str, Change], **properties: Any) -> None:
        """Write the changed tables, then publish them and ``properties`` atomically."""
        version = self._manifest["version"] + 1
        write_tasks = [
            partial(self._write, table, change, version)
            for table, change in changes.items()
        ]
        with session_settings(self.spark, _TIMESTAMP_MICROS_CONF):
            entries = run_concurrently(self.spark, *write_tasks)
        manifest = {
            "version": version,
            "tables": {**self._manifest["tables"], **dict(zip(changes, entries))},
            "properties": {**self.properties, **properties},
        }
        manifest_path = self._commits / f"{version:010}.json"
        if manifest_path.exists():
            raise FileExistsError(f"another writer has committed to {self.folder}")
        temp_path = self._commits / f"{uuid4().hex}.draft"
        temp_path.write_text(json.dumps(manifest))
        temp_path.move_to(manifest_path)
        self._manifest = manifest

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        root = str(self.folder)
        reader = self.spark.read.schema(
            StructType(list(schema)).add("_version", "integer")
        )
        return reader.parquet(*(f"{root}/{part}" for part in parts))

    def _write(self, table: str, change: Change, version: int) -> dict[str, Any]:
        """Write one table's new parts and return its manifest entry."""

        def write_part(df: DataFrame) -> str:
            part = f"{table}/{version:010}-{uuid4().hex}"
            df.withColumn("_version", lit(version)).write.parquet(
                f"{self.folder}/{part}"
            )
            return part

        if isinstance(change, Replace) or table not in self:
            schema = change.rows.schema.jsonValue()
            return {
                "schema": schema,
                "parts": [write_part(change.rows)],
                "keys": [],
                "retired": [],
            }
        entry = {"changes": 1} | self._manifest["tables"][table]
        entry["changes"] += 1
        key_columns_changed = isinstance(change, Upsert) and entry["keys"] not in (
            [],
            change.keys.columns,
        )
        if num_to_compact := (
            len(entry["parts"])
            if key_columns_changed
            else _num_parts_to_compact(entry["changes"])
        ):
            entry, change = self._absorb_newest(entry, change, num_to_compact)
        if isinstance(change, Append):
            return {**entry, "parts": [*entry["parts"], write_part(change.rows)]}
        part, tombstone_part = run_concurrently(
            self.spark,
            partial(write_part, change.rows),
            partial(write_part, change.keys),
        )
        updates = {
            "parts": [*entry["parts"], part],
            "keys": change.keys.columns,
            "retired": [*entry["retired"], tombstone_part],
        }
        return entry | updates

    def _absorb_newest(
        self, entry: dict[str, Any], change: Change, num_parts: int
    ) -> tuple[dict[str, Any], Change]:
        """Return the entry without its latest parts, and a single change that applies those parts, then ``change``."""
        cutoff_prefix = entry["parts"][-num_parts:][0].rpartition("-")[0]
        retained = {
            kind: [part for part in entry[kind] if part < cutoff_prefix]
            for kind in ("parts", "retired")
        }
        to_compact = {
            kind: entry[kind][len(parts) :] for kind, parts in retained.items()
        }
        df = self._live_rows(entry | to_compact)
        tombstone_dfs = []
        if to_compact["retired"]:
            tombstone_dfs.append(
                self._scan(to_compact["retired"], df.select(entry["keys"]).schema).drop(
                    "_version"
                )
            )
        if isinstance(change, Upsert):
            df = df.join(change.keys, change.keys.columns, "left_anti")
            tombstone_dfs.append(change.keys)
        df = change.rows.unionByName(df)
        if isinstance(change, Upsert) and change.order:
            df = df.orderBy(*change.order)
        if not (tombstone_dfs and retained["parts"]):
            return entry | retained | {
                "keys": entry["keys"] if retained["retired"] else []
            }, Append(df)
        return entry | retained, Upsert(
            df, reduce(DataFrame.unionByName, tombstone_dfs).distinct()
        )
