"""What jobs write and shuffle must follow the data, not the number of files, tasks or uses of a column."""

import glob

from pyspark.sql import functions as F

from paymart.functions import parsing
from paymart.operators import graph, payments
from paymart.schemas import TRANSACTION_COLUMNS
from paymart.streaming import batches as SB


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _made_up_lines(spark, n):
    """Payments made up for the tests, one line each over 60 days; those of type 'refund' fail."""
    refund = F.col("id") % 3 == 0
    day = F.date_add(F.lit("2022-10-01").cast("date"), (F.col("id") % 60).cast("int"))
    return spark.range(n).select(
        F.format_string("%08x-0000-0000-0000-000000000000", "id").alias("operation_id"),
        F.lit("1").alias("account_number_from"), F.lit("2").alias("account_number_to"), F.lit("420").alias("currency_code"),
        F.lit("russia").alias("country"), F.when(refund, "failed").otherwise("done").alias("status"),
        F.when(refund, "refund").otherwise("c2c_outgoing").alias("transaction_type"), F.lit("10.00").alias("amount"),
        F.concat(day.cast("string"), F.lit(" 10:00:00")).alias("transaction_dt"), F.lit("transactions_batch_1.csv").alias("batch_file"),
    )


def test_many_small_files_arrive_together(spark, tmp_path):
    folder = tmp_path / "store"
    folder.mkdir()
    for i in range(20):
        line = f"{i:08x}-0000-0000-0000-000000000000,1,2,420,russia,done,c2c_outgoing,10.00,2022-10-01 10:00:00"
        (folder / f"transactions_batch_{i}.csv").write_text(",".join(TRANSACTION_COLUMNS) + "\n" + line + "\n")
    out = SB.StreamStore(str(tmp_path / "out"))
    SB.ingest_batches(spark, str(folder), out).awaitTermination()
    staged = spark.read.parquet(out.table("transactions"))
    assert staged.count() == 20
    assert staged.select(SB.BATCH_COLUMN).distinct().count() == 1


def test_files_of_a_batch_are_looked_up_in_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SB, "LISTING_TASKS", 4)
    folder = tmp_path / "store"
    folder.mkdir()
    for i in range(60):
        (folder / f"transactions_batch_{i}.csv").write_text(",".join(TRANSACTION_COLUMNS) + "\n")
    query = SB.ingest_batches(spark, str(folder), SB.StreamStore(str(tmp_path / "out")))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    # Only Spark's own look at what arrived takes a task for every file.
    assert sum(s is not None and s.numTasks == 60 for s in stages) == 1


def test_rules_of_lines_are_compiled(spark):
    """Spark interprets everything inside the argument of a function that takes a lambda."""
    lines = spark.createDataFrame([("no id",) + (None,) * (len(TRANSACTION_COLUMNS) - 1)], ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS))
    checked = lines.select(parsing.broken_columns().alias("reasons"))
    assert checked.first().reasons == sorted(TRANSACTION_COLUMNS)
    assert "lambda" not in checked._jdf.queryExecution().optimizedPlan().toString()


def test_stream_sources_look_up_files_in_few_tasks(spark):
    before = spark.conf.get(SB.LISTING_SETTING)
    with SB.few_listing_tasks(spark):
        assert int(spark.conf.get(SB.LISTING_SETTING)) == SB.LISTING_TASKS
    assert spark.conf.get(SB.LISTING_SETTING) == before


def test_days_get_few_files_from_many_tasks(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).select("id", (F.col("id") % 5).alias("day"))
    SB._write_batch(rows, str(tmp_path / "t"), 0, ("day",))
    assert len(glob.glob(str(tmp_path / "t/day=*/*/*.parquet"))) <= 5 * SB.DAY_PARTS
    assert SB.read_batches(spark, str(tmp_path / "t")).count() == 4000


def test_lines_are_not_copied_to_count_duplicates(spark):
    found = payments.duplicate_operation_ids(_made_up_lines(spark, 10).union(_made_up_lines(spark, 4)))
    assert "Expand" not in _plan(found)
    assert {(r.lines, r.exact_repeats, r.files) for r in found.collect()} == {(2, 1, 1)} and found.count() == 4


def test_edges_stay_in_place_while_ranks_move(spark):
    edges = spark.range(40).select((F.col("id") % 7).alias("src"), (F.col("id") % 11).alias("dst"), F.lit(1).alias("w"))
    graph.scratch.checkpoint_root(spark)
    shares = graph._shares(edges)
    shares.count()
    ranks = spark.range(11).select(F.col("id").alias("node"), F.lit(0.1).alias("rank"))
    plan = _plan(graph._received(shares.hint("merge"), ranks))
    joined = plan[:plan.index("InMemoryRelation")]
    shares.unpersist()
    assert "SortMergeJoin" in joined
    # One exchange for the ranks (below the cached edges in the plan) and one for what the nodes receive.
    assert joined.count("Exchange hashpartitioning") == 1


def test_mart_stream_keeps_no_lines_in_memory(spark, tmp_path, monkeypatch):
    folder = tmp_path / "store"
    folder.mkdir()
    header = ",".join(TRANSACTION_COLUMNS) + "\n"
    line = "00000001-0000-0000-0000-000000000000,1,2,420,russia,done,c2c_outgoing,10.00,2022-10-01 10:00:00\n"
    (folder / "transactions_batch_1.csv").write_text(header + "no id" + line[36:])
    quotes = lambda: spark.createDataFrame([], "date_update string, currency_code string, currency_code_with string, currency_with_div string")
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self) or persist(self, *level))
    out = SB.StreamStore(str(tmp_path / "out"))
    # Both files are made up for the test; the first has no valid line.
    SB.maintain_mart(spark, str(folder), quotes, out).awaitTermination()
    (folder / "transactions_batch_2.csv").write_text(header + line)
    SB.maintain_mart(spark, str(folder), quotes, out).awaitTermination()
    assert [r.cnt_transactions for r in spark.read.parquet(out.staging.mart).collect()] == [1]
    assert not kept
