"""Patent counts joined with caller-supplied economic indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, stddev_pop, try_divide, when

from patentloom.analytics import countries
from patentloom.operators.scratch import materialize
from patentloom.schemas import DOUBLE, INT, TEXT, define_table
from patentloom.store.selection import DEFAULT_SELECTION, Selection
from patentloom.store.tables import Store

GDP = define_table("gdp", ["country"], country=TEXT, gdp_trillions=DOUBLE)
RESEARCH_SPENDING = define_table(
    "research_spending",
    ["country", "year"],
    country=TEXT,
    year=INT,
    rd_spending_pct=DOUBLE,
)

# Default countries for the research spending comparison.
RESEARCH_LEADERS = Selection(countries=("US", "CN", "JP", "DE", "KR"))


def correlate_patents_with_gdp(
    store: Store, gdp: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Join patent counts with GDP by country and add their Pearson correlation to every row.

    The correlation uses countries that have both values, and is null unless both have non-zero
    variance.

    Args:
        gdp: one row per `country`, with `gdp_trillions`. Unmatched countries get a null GDP.
    """
    totals = materialize(countries.count_by_country(store, selection), "countries")
    joined = totals.join(gdp.select(*GDP.columns), "country", "left")
    count_with_gdp = when(col("gdp_trillions").isNotNull(), col("count"))
    correlation = try_divide(
        covar_pop("count", "gdp_trillions"),
        stddev_pop(count_with_gdp) * stddev_pop("gdp_trillions"),
    )
    return joined.withColumn(
        "correlation", joined.agg(correlation).scalar()
    ).withColumn("r_squared", F.pow("correlation", 2))


def join_research_spending(
    store: Store,
    spending: DataFrame,
    lag_years: int = 2,
    selection: Selection = RESEARCH_LEADERS,
) -> DataFrame:
    """Join patent counts by country and year with same-year and lagged research spending.

    Args:
        spending: one row per `country` and `year`, with `rd_spending_pct`. Missing rows yield null.
    """
    current_spending = spending.select(*RESEARCH_SPENDING.columns)
    lagged_spending = spending.select(
        "country",
        (col("year") + lag_years).alias("year"),
        col("rd_spending_pct").alias("rd_spending_pct_lagged"),
    )
    return (
        countries.per_year(store, selection)
        .join(current_spending, ["year", "country"], "left")
        .join(lagged_spending, ["year", "country"], "left")
    )
