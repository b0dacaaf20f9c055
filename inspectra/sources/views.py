"""Named tables for SQL: register the tables of a folder as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectra.sources import readers

TABLE_READERS = {
    "inspections": readers.read_inspections,
    "listing_responses": readers.read_listing_responses,
    "cuisine_vocab": readers.read_cuisine_vocab,
    "violation_catalog": readers.read_violation_catalog,
}


def register_tables(spark: SparkSession, data_dir: str, names=None) -> list[str]:
    """Create or replace a temporary view per table, read with its explicit schema."""
    names = list(names or TABLE_READERS)
    for name in names:
        TABLE_READERS[name](spark, readers.table_path(data_dir, name)).createOrReplaceTempView(name)
    return names


def register(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for SQL and return it."""
    df.createOrReplaceTempView(name)
    return df
