"""Cash collection: receivables over time, payments against student exports, and who still owes.

Exports repeat each other. A sheet row that was loaded again counts once, and of each
registration the newest exported row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.operators.common import non_null
from branchlens.operators.executive import collection_pct
from branchlens.operators.prepare import prepare_students
from branchlens.operators.snapshots import ORDER

LINE = ["source_file", "row_no"]
MONEY_COLUMNS = ("package_fee", "total_paid", "balance")
TOTAL = "decimal(28,2)"


def receivables_history(stu: DataFrame) -> DataFrame:
    """Executive figures per export month, academic year and branch, over the rows standing at the month's end.

    A registration's row stands until a later month replaces it. So each row adds its
    figures in its month and takes them away when it is replaced; running sums of
    these changes give every month, without a copy of the students per month.
    """
    rows = stu.where(F.col("reg_no").isNotNull()).withColumn("month", F.trunc("exported_at", "month"))
    kept = ["academic_year", "branch", *MONEY_COLUMNS]
    last = F.max(F.struct(*ORDER, *kept)).alias("last")
    monthly = rows.groupBy("reg_no", "month").agg(last)
    replaced = F.lead("month").over(Window.partitionBy("reg_no").orderBy("month"))
    both = F.array(F.struct(F.col("month"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign")))
    changes = monthly.withColumn("replaced", replaced).select(*[F.col("last")[c].alias(c) for c in kept], F.inline(both)).where(F.col("month").isNotNull())

    keys = ["academic_year", "branch"]
    signed = lambda c: F.coalesce(F.sum(F.col(c) * F.col("sign")), F.lit(0)).cast(TOTAL)
    sums = non_null(changes, keys).groupBy(*keys, "month").agg(
        F.sum("sign").alias("students"), *[signed(c).alias(c) for c in MONEY_COLUMNS]
    )
    by_month = Window.partitionBy(*keys).orderBy("month")
    running = sums.select(
        *keys, F.col("month").alias("since"), F.lead("month").over(by_month).alias("until"),
        *[F.sum(c).over(by_month).alias(c) for c in ("students", *MONEY_COLUMNS)],
    )
    months = rows.agg(F.collect_set("month")).scalar()  # a few for each year
    return (
        running.where("students > 0")
        .withColumn("month", F.explode(months))
        .where("month >= since AND (until IS NULL OR month < until)")
        .select(
            "month", *keys, "students",
            F.col("package_fee").cast("double").alias("package_value"),
            F.col("total_paid").cast("double").alias("cash_in"),
            F.abs(F.col("balance").cast("double")).alias("outstanding"),
        )
        .withColumn("collection_pct", collection_pct())
    )


def payment_reconciliation(payments: DataFrame, current: DataFrame) -> DataFrame:
    """Cash received per registration against the amount its newest export row in ``current`` states.

    Payments are summed before the join, so an account with very many lines is one row there.
    """
    lines = payments.select(*LINE, "reg_no", "amount").dropDuplicates(LINE).where(F.col("reg_no").isNotNull())
    received = lines.groupBy("reg_no").agg(F.count("*").alias("payments"), F.sum("amount").alias("received"))
    students = current.select("reg_no", F.lit(True).alias("student_found"), F.col("total_paid").cast(TOTAL).alias("stated"))
    money = F.coalesce("received", F.lit(0)).cast(TOTAL)
    return received.join(students, "reg_no", "full_outer").select(
        "reg_no", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), money.alias("received"),
        F.coalesce("student_found", F.lit(False)).alias("student_found"), "stated",
        (money - F.col("stated")).cast(TOTAL).alias("difference"),
    )


def open_balances(current: DataFrame, payments: DataFrame, discounts: DataFrame) -> DataFrame:
    """Students whose newest export row states a debt, with their discounts and last payment."""
    owing = prepare_students(current.where("balance < 0"))
    granted = discounts.select(*LINE, "reg_no", "discount_amount").dropDuplicates(LINE)
    granted = granted.groupBy("reg_no").agg(F.sum("discount_amount").alias("discounts"))
    paid = payments.where("amount > 0").groupBy("reg_no").agg(F.max("paid_at").alias("last_paid_at"))
    return owing.join(granted, "reg_no", "left").join(paid, "reg_no", "left").select(
        "reg_no", "academic_year", "branch", "grade", "package_fee", "total_paid",
        F.coalesce("discounts", F.lit(0)).cast(TOTAL).alias("discounts"),
        (-F.col("balance")).cast("decimal(18,2)").alias("owed"), "last_paid_at",
    )
