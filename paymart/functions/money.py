"""Exact money arithmetic: conversion, and rounding once, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.schemas import AMOUNT_TYPE, CONVERTED_TYPE


def convert_amount(amount: Column, rate: Column) -> Column:
    """amount x rate, with 1 for a missing rate; exact at five decimals."""
    return (amount * F.coalesce(rate, F.lit(1))).cast(CONVERTED_TYPE)


def round_money(total: Column) -> Column:
    """Round an exact sum half away from zero to cents, as decimal(18,2).

    Spark's ROUND on decimals is HALF_UP on the magnitude, i.e. half away from
    zero.  Under ANSI mode a total that does not fit decimal(18,2) raises.
    """
    return F.round(total, 2).cast(AMOUNT_TYPE)


def money_per_account(total: Column, accounts: Column) -> Column:
    """total / accounts rounded once, half away from zero, to cents.

    Decimal division in Spark keeps only six fractional digits, which rounds
    twice (0.10499 / 21 would give 0.01).  Instead work on the exact unscaled
    sum u = total * 10^5: cents = sign(u) * floor((2|u| + 1000 n) / (2000 n)).
    Null when there are no accounts.
    """
    u = (total * F.lit(100000)).cast("decimal(38,0)")
    n = accounts.cast("decimal(20,0)")
    cents = F.call_function("div", F.abs(u) * F.lit(2) + n * F.lit(1000), n * F.lit(2000))
    signed = F.when(u < 0, -cents).otherwise(cents)
    return F.when(accounts > 0, (signed.cast("decimal(20,0)") / F.lit(100)).cast(AMOUNT_TYPE))
