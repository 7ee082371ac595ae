import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paymart.functions import parsing
from paymart.sources import scratch

DAY = dt.date(2022, 10, 1)


def _row(currency, total, day=DAY):
    return (day, currency, Decimal(total), 1, Decimal(total), 1)


def test_a_final_line_break_makes_a_field_invalid(spark):
    row = spark.createDataFrame([("12\n", "1.50\n", "2022-10-01 00:00:00\n")], "a string, b string, c string").select(
        parsing.parse_bigint(F.col("a")), parsing.parse_amount(F.col("b")), parsing.parse_timestamp(F.col("c"))
    ).first()
    assert tuple(row) == (None, None, None)
