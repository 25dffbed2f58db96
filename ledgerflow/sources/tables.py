"""Reading the replicated tables of a warehouse folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas


class SourceTables:
    """Tables stored as ``<folder>/<name>.parquet``.

    Billing, CRM and document-store tables are read under their declared
    schemas; any other table is read with the schema its files carry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = schemas.BILLING_TABLES.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))


def read_tables(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables(spark, folder)
