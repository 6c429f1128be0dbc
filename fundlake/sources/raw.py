"""Reading the raw source files under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundlake.schemas import RAW_SCHEMAS, same_shape


class SchemaMismatch(ValueError):
    """A raw file whose columns or types differ from the declared schema."""


def raw_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail with the table's name when the file's schema is not the declared one.

    Only the Parquet footers are read, so the check costs no data scan.
    """
    declared = RAW_SCHEMAS[name]
    actual = spark.read.parquet(path).schema
    if not same_shape(actual, declared):
        raise SchemaMismatch(
            f"raw table {name!r}: file schema {actual.simpleString()} "
            f"differs from declared {declared.simpleString()}"
        )


def read_raw(spark: SparkSession, folder: str, name: str, check: bool = False) -> DataFrame:
    """Scan one raw table from ``folder/<name>.parquet`` under its declared schema."""
    path = raw_path(folder, name)
    if check:
        check_schema(spark, path, name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


class RawFolder:
    """The raw tables of one folder, read lazily and reused within a session."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.folder, name)
        return self._frames[name]
