"""Strict date parsing and year ranges."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_replace


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of calendar years from `first` to `last`."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not date.min.year <= self.first <= self.last <= date.max.year:
            raise ValueError(
                f"{self.first}-{self.last} is not a range of calendar years"
            )

    def holds_date(self, date_col: Column) -> Column:
        """Check if a date is in range. Uses date bounds, not `year()`, for row group pruning."""
        bounds = (f"{self.first:04d}-01-01", f"{self.last:04d}-12-31")
        return date_col.between(*[lit(bound).cast("date") for bound in bounds])

    def holds_year(self, year: Column) -> Column:
        return year.between(self.first, self.last)


REPORTING_YEARS = YearRange(2004, 2024)
ALL_YEARS = YearRange(date.min.year, date.max.year)


def iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    return regexp_extract(text, r"\A\d{4}-\d{2}-\d{2}\z", 0).try_cast("date")


def compact_date(text: Column | str) -> Column:
    """Parse a date in strict yyyyMMdd format, returning null if it is malformed or invalid."""
    digits = regexp_extract(text, r"\A\d{8}\z", 0)
    return regexp_replace(digits, r"(\d{4})(\d{2})(\d{2})", "$1-$2-$3").try_cast("date")
