"""Schools and home areas tab: feeder schools, districts and grade mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.formatting import percent_label, table_percent
from branchlens.operators.common import frequency, most_frequent_first, ranked


def top_schools(stu: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` feeder schools with most student rows, with their rank."""
    return ranked(frequency(stu, ["school"], "students"), "school", "students", k).orderBy("rank")


def top_districts(stu: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` home districts with most student rows, with their rank."""
    return ranked(frequency(stu, ["district"], "students"), "district", "students", k).orderBy("rank")


def students_by_school_branch(stu: DataFrame) -> DataFrame:
    """Student rows per (school, branch), most first; no limit."""
    counts = frequency(stu, ["school", "branch"], "students")
    return most_frequent_first(counts, "students", ["school", "branch"])


def _grade_share(stu: DataFrame, area: str) -> DataFrame:
    # Count first, then take shares over the counted rows: the window only
    # sees one row per (area, grade), never the raw student rows.
    counts = frequency(stu, [area, "grade"], "students")
    total = F.sum("students").over(Window.partitionBy(area))
    pct = table_percent(F.col("students"), total)
    return counts.withColumn("pct", pct).withColumn("label", percent_label("pct", "students"))


def grade_share_by_district(stu: DataFrame) -> DataFrame:
    """Students per grade in each home district and the grade's share there."""
    return _grade_share(stu, "district")


def grade_share_by_village(stu: DataFrame) -> DataFrame:
    """Students per grade in each village name (namesakes in different
    districts are one village) and the grade's share there."""
    return _grade_share(stu, "village")
