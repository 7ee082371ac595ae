"""How staging loads read, check and publish (hand-made lines of tests/golden.py, and odd ones made up here)."""

import datetime as dt
import uuid
from paymart.plans import staging
from paymart.sources import scratch
from paymart.sources import store as S
from tests import golden

D1, D2 = dt.date(2022, 10, 1), dt.date(2022, 10, 2)


def _counted(rows, seen):
    """The rows, with every one that is read added to the accumulator."""

    def read(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(read, rows.schema)


def test_a_load_reads_the_lines_once(spark):
    lines, quotes = golden.raw_frames(spark)
    for load in (lambda s, raw: staging.load_transactions_day(spark, raw, s, D1), lambda s, raw: staging.load_staging_range(spark, raw, quotes, s, D1, D2)):
        seen = spark.sparkContext.accumulator(0)
        load(S.Store(scratch.new_work_dir(spark, "once")), _counted(lines, seen))
        assert seen.value == lines.count()


def test_empty_tables_load_nothing(spark):
    lines, quotes = golden.raw_frames(spark)
    store = S.Store(scratch.new_work_dir(spark, "empty"))
    found = staging.load_staging_range(spark, lines.where("false"), quotes.where("false"), store, D1, D2)
    assert found == staging.RangeLoad([], [], {}, {"currencies": [], "transactions": []})
    assert staging.load_transactions_day(spark, spark.createDataFrame([], lines.schema), store, D1).outcome == "unchanged"
