"""The dashboard selection and the filters of each report scope.

A report never sees the whole selection: payments are narrowed by year and
branch, students by year, branch, district and village, discounts by branch
and discount name, and the year-comparison reports by everything but the year.
A filter on a column the table lacks is skipped, and an unset field means all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Selection:
    """One value per filter; ``None`` selects everything."""

    year: str | None = None
    branch: str | None = None
    district: str | None = None
    village: str | None = None
    discount: str | None = None

    def _apply(self, df: DataFrame, pairs: list[tuple[str, str | None]]) -> DataFrame:
        cond = None
        for column, value in pairs:
            if value is None or column not in df.columns:
                continue
            c = F.col(column) == F.lit(value)
            cond = c if cond is None else cond & c
        return df if cond is None else df.where(cond)

    def transactions(self, trx: DataFrame) -> DataFrame:
        """Prepared payments of the selected year and branch."""
        return self._apply(trx, [("academic_year", self.year), ("branch", self.branch)])

    def students(self, stu: DataFrame) -> DataFrame:
        """Prepared students of the selected year, branch, district and village."""
        return self._apply(stu, [
            ("academic_year", self.year),
            ("branch", self.branch),
            ("district", self.district),
            ("village", self.village),
        ])

    def students_all_years(self, stu: DataFrame) -> DataFrame:
        """Prepared students of the selection, ignoring the year."""
        return self._apply(stu, [
            ("branch", self.branch),
            ("district", self.district),
            ("village", self.village),
        ])

    def discounts(self, dis: DataFrame) -> DataFrame:
        """Prepared discounts of the selected branch and discount name (no year)."""
        return self._apply(dis, [("branch", self.branch), ("discount_name", self.discount)])
