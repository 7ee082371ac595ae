"""Loads, deletes, upserts and backfills on a store in a fresh folder, with
hand-made lines (tests/golden.py) and odd rows made up for each case."""

import datetime as dt
import os


from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from paymart.plans import staging
from paymart.sources import scratch
from paymart.sources import store as S
from tests import golden

D1 = dt.date(2022, 10, 1)
D2 = dt.date(2022, 10, 2)


def _store(spark):
    return S.Store(scratch.new_work_dir(spark, "scenario"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _mart_rows(spark, store):
    return sorted(tuple(r) for r in S.read_mart(spark, store).collect())


def _load_days(spark, store, lines, quotes, days):
    for d in days:
        staging.load_staging_day(spark, lines, quotes, store, d)


def test_correction_replaces_only_that_day(spark):
    lines, quotes = golden.raw_frames(spark)
    store = _store(spark)
    _load_days(spark, store, lines, quotes, [D1, D2])
    fewer = [r for r in golden.BATCH_LINES if not r[0].endswith("0005")]
    staging.load_transactions_day(spark, golden.raw_frames(spark, fewer)[0], store, D1)
    staged = S.read_transactions(spark, store)
    assert staged.where(F.col("business_date") == D1).count() == 10
    assert staged.where(F.col("business_date") == D2).count() == 1


def test_empty_reload_keeps_the_day(spark):
    lines, quotes = golden.raw_frames(spark)
    store = _store(spark)
    _load_days(spark, store, lines, quotes, [D1])
    only_d2 = [r for r in golden.BATCH_LINES if r[8].startswith("2022-10-02")]
    result = staging.load_transactions_day(spark, golden.raw_frames(spark, only_d2)[0], store, D1)
    assert result.outcome == "unchanged" and result.rows == 11
    assert S.read_transactions(spark, store).count() == 11


def test_bad_timestamp_fails_every_day(spark):
    bad = golden.BATCH_LINES + [("00000000-0000-0000-0000-00000000000f", "1", "2", "410", "aa", "done", "t", "1.00",
                                  "not-a-date", "transactions_batch_2.csv")]
    store = _store(spark)
    with pytest.raises(staging.LoadError):
        staging.load_transactions_day(spark, golden.raw_frames(spark, bad)[0], store, D2)
    assert S.read_transactions(spark, store).count() == 0


def test_empty_timestamp_is_dropped(spark):
    blank = golden.BATCH_LINES + [("00000000-0000-0000-0000-00000000000f", "1", "2", "410", "aa", "done", "t", "1.00",
                                    None, "transactions_batch_2.csv")]
    store = _store(spark)
    result = staging.load_transactions_day(spark, golden.raw_frames(spark, blank)[0], store, D1)
    assert result.rows == 11


def test_constraint_fails_only_its_day(spark):
    # A made-up line on 2022-10-02 with a 21-byte country.
    long_country = golden.BATCH_LINES + [("00000000-0000-0000-0000-00000000000f", "1", "2", "410", "x" * 21, "done",
                                           "t", "1.00", "2022-10-02 05:00:00", "transactions_batch_2.csv")]
    lines = golden.raw_frames(spark, long_country)[0]
    store = _store(spark)
    assert staging.load_transactions_day(spark, lines, store, D1).rows == 11
    with pytest.raises(staging.LoadError):
        staging.load_transactions_day(spark, lines, store, D2)
    loaded = staging.load_staging_range(spark, lines, golden.raw_frames(spark)[1], store, D1, D2)
    assert loaded.failed == {D2: "invalid lines"} and loaded.line_days == [D1]


def test_delete_and_append(spark):
    lines, quotes = golden.raw_frames(spark)
    store = _store(spark)
    staging.append_lines(lines, store)
    staging.append_lines(lines, store)
    assert S.read_transactions(spark, store).count() == 24
    staging.delete_staged_day(spark, store, D1)
    staging.delete_staged_day(spark, store, dt.date(2022, 12, 25))
    left = S.read_transactions(spark, store)
    assert left.count() == 2 and left.where(F.col("business_date") == D1).count() == 0
