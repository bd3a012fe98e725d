"""Streaming reports equal the batch reports however the rows arrive, and a
restart from the checkpoint neither loses nor double-counts rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from branchlens.operators import receivables
from branchlens.operators.prepare import prepare_students
from branchlens.sources.tables import read_table
from branchlens.sources.versions import current_folders, replace_table
from branchlens.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def split_table(spark, name, target, parts):
    rows = read_table(spark, data_dir("odd"), name)
    folder = os.path.join(target, f"{name}.parquet")
    for part in rows.randomSplit([1.0] * parts, seed=11):
        part.coalesce(1).write.mode("append").parquet(folder)
    return rows


def test_payment_status_stream_with_restart(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    state = os.path.join(scratch_dir, "state")
    rows = read_table(spark, data_dir("odd"), "enrollments")
    first, late = rows.randomSplit([0.6, 0.4], seed=3)
    folder = os.path.join(tables, "enrollments.parquet")
    first.write.parquet(folder)
    jobs.streaming_payment_status(spark, tables, state_dir=state)
    # late rows arrive after a stop; the restarted query continues from its checkpoint
    late.write.mode("append").parquet(folder)
    result = jobs.streaming_payment_status(spark, tables, state_dir=state)
    expected = receivables.payment_status_by_district(prepare_students(rows))
    assert sorted(result.columns) == sorted(expected.columns)
    assert_same_rows([tuple(r) for r in result.select(*expected.columns).collect()], [tuple(r) for r in expected.collect()])


def test_revenue_by_day_stream_in_small_batches(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    rows = split_table(spark, "payments", tables, 4)
    stream = jobs.read_table_stream(spark, tables, "payments", files_per_batch=1)
    from branchlens.streaming.reports import revenue_by_day_counts, start_report_stream

    state = os.path.join(scratch_dir, "state")
    q = start_report_stream(revenue_by_day_counts(stream), state)
    q.awaitTermination()
    result = spark.read.parquet(current_folders(spark, state)["result"])
    batch = revenue_by_day_counts(rows)
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in batch.collect()])


def test_readers_see_a_complete_result_during_an_update(spark, scratch_dir):
    table = lambda *values: spark.createDataFrame([(v,) for v in values], "value int")
    replace_table(table(1, 2), scratch_dir, "result")
    opened = spark.read.parquet(current_folders(spark, scratch_dir)["result"])
    failing = table(3).select(F.raise_error(F.lit("stopped")).cast("int").alias("value"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing, scratch_dir, "result")
    assert spark.read.parquet(current_folders(spark, scratch_dir)["result"]).count() == 2
    replace_table(table(1, 2, 3), scratch_dir, "result")
    assert opened.count() == 2
    assert spark.read.parquet(current_folders(spark, scratch_dir)["result"]).count() == 3
