"""Files that overlap: odd rows, and what finding them costs."""

from __future__ import annotations

from branchlens.operators.data_checks import overlapping_exports
from tests.test_plans import plan

# Made up for the test: file and item of each row.
ROWS = [
    ("a", "1"), ("a", "1"), ("a", "2"), ("a", None), ("b", "1"), ("b", "3"), ("c", "1"), ("c", "2"), ("c", "4"), ("c", "4 "),
    ("d", "5"), ("e", None), (None, "1"), (None, "6"), ("f", ""), ("g", ""), ("g", ""),
]


def stored(spark, tmp_path):
    spark.createDataFrame(ROWS, "source_file string, item string").write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


def test_repeated_and_missing_entries_change_nothing(spark, tmp_path):
    found = overlapping_exports(stored(spark, tmp_path), "table", "item").drop("dataset").collect()
    assert sorted(map(tuple, found)) == [
        ("a", "b", 2, 2, 1, 50.0), ("a", "c", 2, 4, 2, 100.0), ("b", "c", 2, 4, 1, 50.0), ("f", "g", 1, 1, 1, 100.0),
    ]


def test_rows_are_read_once_and_shuffled_by_item_alone(spark, tmp_path):
    pairs = overlapping_exports(stored(spark, tmp_path), "table", "item")
    pairs.collect()
    text = plan(pairs)
    assert text.split("Initial Plan")[0].count("Scan parquet") == 1
    assert "hashpartitioning(item#" in text and "hashpartitioning(source_file#" not in text
