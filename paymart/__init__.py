"""paymart: a Spark-native pipeline for multi-currency payments.

Transaction batches and a currency-rate history arrive as CSV text. paymart
validates and types them, stages them in day-partitioned tables that can be
reloaded safely, converts amounts into a reporting currency at each day's
rate, and maintains a daily per-currency mart.  Every step is a DataFrame
plan, so Catalyst prunes columns, pushes filters into the scans and picks the
join strategy; nothing passes fact rows through the Spark driver.

Layout:
    functions  Column expressions: parsing, validation rules, money rounding.
    operators  DataFrame -> DataFrame building blocks and reports.
    sources    Readers and writers: the raw tables, CSV stores, the staging
               store (day partitions, upserts), JDBC.
    plans      Multi-step jobs: daily loads, mart refresh, backfills.
    streaming  Structured Streaming versions of the ingest and mart jobs.
    queries    One function per named report, taking (spark, tables_dir).
"""

TARGET_CURRENCY = 420
