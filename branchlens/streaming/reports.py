"""Streaming receivables and revenue reports.

Both are running aggregations without a watermark: every row counts however
late it arrives, and the state holds one row per report key (year, branch,
district or branch, day), which grows with the number of keys and not with
the number of rows. Each micro-batch rewrites the result table from the
complete aggregate, and the checkpoint makes a restart resume exactly where
the last committed batch ended, so no row is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from branchlens.operators.common import money_sum, non_null
from branchlens.operators.prepare import prepare_students, prepare_transactions
from branchlens.operators.receivables import DISTRICT_KEYS, status_crosstab
from branchlens.functions.formatting import table_percent
from branchlens.sources.versions import replace_table


def payment_status_counts(student_rows: DataFrame) -> DataFrame:
    """Running paid / instalment counts per year, branch and district."""
    return status_crosstab(prepare_students(student_rows), DISTRICT_KEYS)


def with_status_shares(counts: DataFrame) -> DataFrame:
    """Totals and table shares of a paid / instalment crosstab."""
    return counts.withColumn("students", F.col("paid") + F.col("instalment")).withColumns({
        "pct_paid": table_percent("paid", "students"),
        "pct_instalment": table_percent("instalment", "students"),
    })


def revenue_by_day_counts(payment_rows: DataFrame) -> DataFrame:
    """Running payment count and revenue per branch and calendar day."""
    trx = prepare_transactions(payment_rows).withColumn("paid_date", F.to_date("paid_at"))
    return non_null(trx, ["branch", "paid_date"]).groupBy("branch", "paid_date").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("revenue")
    )


def _rewrite(state_dir: str, finish=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(finish(batch) if finish else batch, state_dir, "result")
    return write


def start_report_stream(
    aggregated: DataFrame, state_dir: str, finish=None, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation in complete mode into the table ``result`` of ``state_dir``.

    Each batch writes a new version, and readers change over when it is complete.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running and picks up new files as they land.
    """
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(_rewrite(state_dir, finish))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
