"""The stored tables, read with their declared schemas.

A data directory holds one Parquet dataset per table (``waterdata``,
``sitelocations``, ``payloads``), either a single file ``<name>.parquet`` or a
folder of that name, possibly partitioned. Schemas are declared so that site
codes stay text and no type is guessed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaugekit.schemas import TABLE_SCHEMAS
from gaugekit.sources.files import exists


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    file_path = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir:
        return file_path if exists(SparkSession.active(), file_path) else os.path.join(data_dir, name)
    if os.path.exists(file_path):
        return file_path
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    # Cast by name to the declared schema; this is a projection only and keeps
    # pushdown and pruning intact. Partition columns not in the schema drop out.
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def waterdata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "waterdata")


def sitelocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sitelocations")


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payloads")


def table_scan(readings: DataFrame) -> DataFrame:
    """Every stored row and column unchanged: no filter, dedupe or cleaning."""
    return readings
