"""Chances that debts are settled, measured on what happened later."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from branchlens.operators import forecast
from branchlens.plans import reports
from branchlens.sources.tables import read_table
from tests.conftest import data_dir

AS_OF = datetime(2025, 10, 1)


def test_without_earlier_debts_and_on_odd_rows(spark):
    rows = read_table(spark, data_dir("odd"), "enrollments")
    first_year = forecast.collection_forecast(forecast.debt_states(rows, datetime(2022, 1, 1))).collect()
    assert {r.chance for r in first_year} <= {forecast.UNKNOWN}
    assert all(r.chance is not None for r in reports.collection_forecast(spark, data_dir("odd")).collect())
    assert forecast.collection_forecast(forecast.debt_states(rows.limit(0), AS_OF)).count() == 0
