"""Conditional sums and linear regression for aggregating multiple series in a single pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, regr_slope, struct, when
from pyspark.sql.window import WindowSpec


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching the condition, or return 0 if none in the group match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def fit_line(
    x: Column | str, y: Column | str, over: WindowSpec | None = None
) -> Column:
    """Fit a least-squares line of `y` on `x` over a group or window. A single point gives slope 0.

    The line is stored as its slope and centroid, which loses less precision than an intercept at
    year 0 would.
    """
    aggs = [regr_slope(y, x), avg(x), avg(y)]
    slope, mean_x, mean_y = aggs if over is None else [agg.over(over) for agg in aggs]
    return struct(
        coalesce(slope, lit(0.0)).alias("slope"), mean_x.alias("x"), mean_y.alias("y")
    )


def evaluate_line(line: Column, x: Column) -> Column:
    """Evaluate a line returned by `fit_line` at `x`."""
    return line["y"] + line["slope"] * (x - line["x"])
