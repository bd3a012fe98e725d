"""Properties: status counts add up, results do not depend on row order or
partitioning, and the village sketch stays within 5% of the exact count."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchlens.operators import receivables
from branchlens.operators.prepare import prepare_students
from branchlens.plans import reports
from branchlens.schema import ENROLLMENTS
from tests.conftest import data_dir

# made-up student rows with awkward codes, spaces and null balances
codes = st.sampled_from(["168", " 192 ", "219　", "305", "168.0", "", None])
years = st.sampled_from(["2425", "2425.0", " 2324", None, ""])
areas = st.sampled_from(["Bannu", "Bannu ", "BANNU", "Janu", None])
balances = st.one_of(st.none(), st.integers(-5000, 5000).map(Decimal))
student = st.tuples(codes, years, areas, balances)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(student, max_size=40))
def test_crosstab_matches_brute_force(spark, rows):
    data = [
        (f"R{i}", "f.xlsx", i, None, None, b, y, None, None, None, a, None, None, None, bal)
        for i, (b, y, a, bal) in enumerate(rows)
    ]
    stu = prepare_students(spark.createDataFrame(data, ENROLLMENTS)).repartition(3)
    got = {(r.academic_year, r.branch, r.district): (r.paid, r.instalment, r.students)
           for r in receivables.payment_status_by_district(stu).collect()}
    names = {"168": "NF Halim", "192": "NF Condet", "219": "NF Tebet"}
    expect = Counter()
    for b, y, a, bal in rows:
        if b is None or y is None or a is None:
            continue
        key = (y.strip(), names.get(b.strip(), b.strip()), a)
        expect[key + ("paid" if bal is not None and bal >= 0 else "inst",)] += 1
    keys = {k[:3] for k in expect}
    assert set(got) == keys
    for k in keys:
        paid, inst = expect[k + ("paid",)], expect[k + ("inst",)]
        assert got[k] == (paid, inst, paid + inst)


def test_result_ignores_row_order_and_partitioning(spark):
    from branchlens.sources.tables import read_table

    raw = read_table(spark, data_dir("odd"), "enrollments")
    a = receivables.payment_status_by_village(prepare_students(raw))
    b = receivables.payment_status_by_village(prepare_students(raw.orderBy(F.rand(5)).repartition(7)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_village_sketch_within_five_percent(spark):
    for folder in ("sf0.1", "odd"):
        est = {r.branch: r.villages_estimate for r in reports.approx_distinct_villages(spark, data_dir(folder)).collect()}
        stu = prepare_students(spark.read.parquet(data_dir(folder) + "/enrollments.parquet"))
        exact = {r.branch: r.n for r in stu.where("branch is not null").groupBy("branch")
                 .agg(F.count_distinct("village").alias("n")).collect()}
        assert set(est) == set(exact)
        for b, n in exact.items():
            assert abs(est[b] - n) <= 0.05 * n
