"""Access to the raw layer a job reads from.

A job reads its raw tables through a ``RawLayer``: either the delivered
extract files themselves or the dated raw-layer (ODS) tables of a warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import schema_of
from strata.sources.tables import read_table, table_path
from strata.storage import files, tables

LOADED = "_loaded.json"  # the extract that a raw-layer table was loaded from as a whole


@dataclass(frozen=True)
class RawLayer:
    spark: SparkSession
    source_dir: str | None = None
    warehouse: str | None = None

    def table(self, name: str) -> DataFrame:
        if self.warehouse is not None and name != "sys_user":
            return tables.read_table(self.spark, ods_path(self.warehouse, name), schema_of(name), "pt")
        if self.source_dir is None:
            raise ValueError(f"no source for {name}")
        return read_table(self.spark, self.source_dir, name)

    def deliveries(self, names: Sequence[str]) -> dict[str, dict[str, list[str]]]:
        """For each table of the raw layer the loaded extract dates with their versions; nothing for plain extracts."""
        return {n: tables.versions(self.spark, ods_path(self.warehouse, n)) for n in names} if self.warehouse else {}

    def fingerprints(self, names: Sequence[str]) -> dict[str, str]:
        """For each table a value that changes when its rows are delivered or loaded again.

        A raw-layer table that holds the whole extract has the extract's own value, so
        jobs that read one or the other know each other's results.
        """
        return {n: self._fingerprint(n) for n in names}

    def _fingerprint(self, name: str) -> str:
        if self.warehouse is None or name == "sys_user":
            return files.fingerprint(self.spark, table_path(self.source_dir, name))
        path = ods_path(self.warehouse, name)
        loaded, now = files.read_json(self.spark, f"{path}/{LOADED}") or {}, tables.stamp(self.spark, path)
        return loaded["source"] if loaded.get("stamp") == now else now


def note_whole_load(spark: SparkSession, warehouse: str, name: str, source: str) -> None:
    """Remember that the raw-layer table holds exactly the extract with this fingerprint."""
    path = ods_path(warehouse, name)
    files.write_json(spark, f"{path}/{LOADED}", {"stamp": tables.stamp(spark, path), "source": source})


def ods_path(warehouse: str, source_table: str) -> str:
    return f"{warehouse}/ods/ods_{source_table}"


def from_extracts(spark: SparkSession, source_dir: str) -> RawLayer:
    return RawLayer(spark, source_dir=source_dir)
