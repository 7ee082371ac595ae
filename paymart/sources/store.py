"""The staging and mart store: day-partitioned Parquet tables on a shared path.

Layout under one root:
    staging/transactions   partitioned by business_date
    staging/currencies     partitioned by business_date
    dwh/global_metrics     partitioned by date_update

Every write replaces whole day partitions through Spark's dynamic partition
overwrite, so a rerun of a day gives the same table and a failed task is
simply retried.  Days not in the written DataFrame are never touched; an
empty DataFrame changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from paymart.schemas import MART_SCHEMA, STAGED_RATE_SCHEMA, STAGED_TRANSACTION_SCHEMA


@dataclass(frozen=True)
class Store:
    root: str

    @property
    def transactions(self) -> str:
        return f"{self.root}/staging/transactions"

    @property
    def currencies(self) -> str:
        return f"{self.root}/staging/currencies"

    @property
    def mart(self) -> str:
        return f"{self.root}/dwh/global_metrics"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/staging/quarantine"

    @property
    def mart_write(self) -> str:
        """Rows on their way into the mart; empty when the last write finished."""
        return f"{self.root}/dwh/_global_metrics_write"


def _exists(spark: SparkSession, path: str) -> bool:
    """True when path holds a readable Parquet dataset."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def has_data(spark: SparkSession, path: str) -> bool:
    """True when path holds a readable Parquet dataset."""
    return _exists(spark, path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to path has committed (its _SUCCESS marker exists)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def read_partitioned(spark: SparkSession, path: str, schema, partition_col: str) -> DataFrame:
    """A day-partitioned table; a table never written reads as empty with its schema."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_transactions(spark: SparkSession, store: Store) -> DataFrame:
    return read_partitioned(spark, store.transactions, STAGED_TRANSACTION_SCHEMA, "business_date")


def read_currencies(spark: SparkSession, store: Store) -> DataFrame:
    return read_partitioned(spark, store.currencies, STAGED_RATE_SCHEMA, "business_date")


def read_mart(spark: SparkSession, store: Store) -> DataFrame:
    return read_partitioned(spark, store.mart, MART_SCHEMA, "date_update")


def replace_days(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the day partitions present in df; other days stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str, partition_col: str, columns: tuple[str, ...]) -> None:
    """Append rows by column name, keeping duplicates and every row already stored."""
    df.select(*columns).write.mode("append").partitionBy(partition_col).parquet(path)


def delete_day(spark: SparkSession, path: str, partition_col: str, day: dt.date, schema) -> None:
    """Remove one day from a day-partitioned table, leaving every other day untouched.

    The day's partition is overwritten with no rows: Spark's overwrite
    replaces the partition folder's files by an empty file carrying the
    schema, so the day reads as empty.  Deleting an absent day changes nothing.
    """
    if not _exists(spark, f"{path}/{partition_col}={day.isoformat()}"):
        return
    data_schema = [f for f in schema.fields if f.name != partition_col]
    empty = spark.createDataFrame([], T.StructType(data_schema))
    empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={day.isoformat()}")
