"""How likely open debts are to be settled, learned from how earlier debts went on.

Debts follow the school year. So the examples are the debts that stood on the same
day of earlier years, with the newest row known since then as their outcome. What
tells most is the amount still owed, and its share of the package fee.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.operators.snapshots import ORDER

YEARS = 5  # earlier years to learn from
PENALTY = 1e-3  # keeps weights finite where the examples can be told apart without error
UNKNOWN = 0.5  # chance where no earlier debt has an outcome


def debt_states(stu: DataFrame, as_of: datetime, years: int = YEARS) -> DataFrame:
    """Per registration the newest row known at ``as_of``, ``last``, and those known on the same day of earlier years.

    ``earlier`` holds a struct of ``day`` and ``row`` for each year. Rows exported at
    ``as_of`` or later are not read.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    days = [now - F.make_ym_interval(F.lit(n)) for n in range(1, years + 1)]
    known = stu.where(F.col("reg_no").isNotNull() & (F.col("exported_at") < now))
    row = F.struct(*ORDER, "balance", "package_fee")
    newest = [F.max(F.when(F.col("exported_at") < day, row)).alias(f"row_{n}") for n, day in enumerate(days)]
    states = known.groupBy("reg_no").agg(F.max(row).alias("last"), *newest)
    earlier = F.array(*[F.struct(day.alias("day"), F.col(f"row_{n}").alias("row")) for n, day in enumerate(days)])
    return states.select("reg_no", "last", earlier.alias("earlier"))


def _traits(row: Column) -> dict[str, Column]:
    """What a debt is judged by; without a package fee all of it counts as owed."""
    owed, fee = -row["balance"].cast("double"), row["package_fee"].cast("double")
    share = F.when(fee > 0, F.least(owed / fee, F.lit(1.0))).otherwise(F.lit(1.0))
    return {"amount": F.log1p(owed), "share": share}


def collection_forecast(states: DataFrame) -> DataFrame:
    """``reg_no``, ``balance`` and the ``chance`` of settlement for every student whose last row states a debt.

    ``states`` comes from ``debt_states`` and is read twice, so store it first.
    """
    debts = states.select("last", F.inline("earlier")).where("row.balance < 0 AND last.exported_at >= day AND last.balance IS NOT NULL")
    settled = (F.col("last.balance") >= 0).cast("double").alias("settled")
    examples = debts.select(settled, *[trait.alias(name) for name, trait in _traits(F.col("row")).items()])
    chance = F.lit(UNKNOWN)
    if not examples.isEmpty():
        traits = _traits(F.col("last"))
        rows = VectorAssembler(inputCols=list(traits), outputCol="traits").transform(examples)
        model = LogisticRegression(featuresCol="traits", labelCol="settled", regParam=PENALTY).fit(rows)
        log_odds = F.lit(float(model.intercept))
        for weight, trait in zip(model.coefficients, traits.values()):
            log_odds = log_odds + F.lit(float(weight)) * trait
        chance = 1 / (1 + F.exp(-log_odds))
    return states.where("last.balance < 0").select("reg_no", "last.balance", chance.alias("chance"))
