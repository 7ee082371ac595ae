"""Access to the raw tables a daily import receives, stored as Parquet.

tables_dir holds one Parquet dataset per table:
    txn_batch_rows  one row per data line of a CSV object, every field as text,
                    plus batch_file, the object it came from
    batch_objects   the listing of the object store
    rate_quotes     the lines of the currency-rate history, as text
    mart_prior      the stored mart as an earlier run left it
    staging_prior   typed lines as earlier imports staged them
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_batch_rows")


def batch_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_objects")


def rate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_quotes")


def mart_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mart_prior")


def staging_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staging_prior")
