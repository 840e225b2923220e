"""Checked reads of source extracts and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.schemas import SOURCE_DDL, schema_of


class SchemaMismatch(ValueError):
    """The stored extract does not have the declared columns and types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored schema {found.simpleString()} differs from declared {declared.simpleString()}"
        )


def read_table(spark: SparkSession, source_dir: str, name: str, *, check: bool = True) -> DataFrame:
    """Read one source or catalog table with its declared schema.

    The footer schema is compared with the declaration first (a metadata-only
    read), so a changed extract is rejected before any job uses it.
    """
    path = table_path(source_dir, name)
    declared = schema_of(name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def declared_tables() -> tuple[str, ...]:
    return tuple(SOURCE_DDL)
