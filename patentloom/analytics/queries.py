"""Predefined analytical queries on the store at `data_dir`, with default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from patentloom.analytics import (
    anomalies,
    companies,
    countries,
    dashboard,
    estimates,
    forecasts,
    inventors,
    trajectories,
    volume,
)
from patentloom.functions.dates import REPORTING_YEARS, YearRange
from patentloom.store.selection import DEFAULT_SELECTION, FEATURED_SELECTION, Selection
from patentloom.store.tables import open_store


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts of patents, inventors and companies."""
    return volume.count_totals(open_store(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents by filing year over the store's full history."""
    return volume.count_by_filing_year(open_store(spark, data_dir)).orderBy(
        "filing_year"
    )


def volume_annual(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the yearly volume of classified patents with year-over-year growth."""
    return volume.annual(open_store(spark, data_dir), selection)


def volume_annual_filtered(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(countries=("US", "CN", "JP"), sections=("G", "H")),
) -> DataFrame:
    """Return yearly volume and growth, by default for physics and electricity in US, CN and JP."""
    return volume.annual(open_store(spark, data_dir), selection)


def volume_monthly(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly patent volume for the selected years, countries and CPC sections."""
    return volume.count_by_month(open_store(spark, data_dir), selection).orderBy(
        "month"
    )


def tech_breakdown(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return yearly patent volume by CPC section."""
    return volume.per_section(open_store(spark, data_dir), selection).orderBy(
        "year", "cpc_section"
    )


def us_cn_trend(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """The yearly output of the United States and of China in two columns."""
    return volume.pivot_by_country(
        open_store(spark, data_dir), ("US", "CN"), years
    ).orderBy("year")


def green_trend(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return yearly green-technology patent counts with a fixed emissions reference line."""
    return volume.green(open_store(spark, data_dir), selection).orderBy("year")


def top_inventors(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top inventors by patent count."""
    return inventors.get_top_inventors(open_store(spark, data_dir), limit)


def inventor_ranks(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top inventors with their global and per-country ranks."""
    return inventors.rank_top_inventors(open_store(spark, data_dir), limit)


def inventor_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked inventors with a running patent total, for a concentration curve."""
    return inventors.compute_running_totals(open_store(spark, data_dir))


def inventor_ranking(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return top inventor profiles with active years and the alphabetically last CPC section."""
    return inventors.build_profiles(open_store(spark, data_dir), limit)


def inventor_company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean team size and counts of patents with and without an owner, by filing year."""
    return inventors.summarise_teams_and_ownership(open_store(spark, data_dir)).orderBy(
        "filing_year"
    )


def top_companies(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top companies by patent count."""
    return companies.get_top_companies(open_store(spark, data_dir), limit)


def company_market_share(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = REPORTING_YEARS,
    limit: int = 50,
) -> DataFrame:
    """Return the top owners by name, with market share and change from pre-2014 to 2014 onward."""
    return companies.market_share(open_store(spark, data_dir), years, limit=limit)


def assignee_type_trend(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count patent-company links per year for universities, government bodies and corporations."""
    return companies.type_trend(open_store(spark, data_dir), selection).orderBy(
        "year", "type"
    )


def entity_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all inventors and companies with their patent counts."""
    store = open_store(spark, data_dir)
    by_inventor = inventors.patent_counts(store, "left").select(
        lit("inventor"), "inventor_id", "full_name", "patent_count"
    )
    by_company = companies.count_patents(store).select(
        lit("company"), "company_id", "company_name", "patent_count"
    )
    return by_inventor.union(by_company).toDF(
        "entity_type", "entity_id", "entity_name", "patent_count"
    )


def country_inventors_and_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventors and their distinct linked patents by country."""
    counts = countries.count_inventors_and_patents(open_store(spark, data_dir))
    return counts.orderBy(desc("patent_count"), "country")


def country_output(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count patents by country and year, and add each country's total."""
    return countries.with_totals(
        countries.per_year(open_store(spark, data_dir), selection)
    )


def country_totals(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count patents by country across all selected years, for a world map."""
    return countries.count_by_country(open_store(spark, data_dir), selection)


def country_section_counts(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count patents by country and CPC section, in long format with no top-N limit."""
    return countries.count_by_section(open_store(spark, data_dir), selection)


def country_tech_heatmap(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    limit: int = 15,
) -> DataFrame:
    """Return patent counts for the top countries, pivoted by CPC section."""
    return countries.heatmap(open_store(spark, data_dir), selection, limit)


def grant_delay(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute the mean months from filing to publication by country and CPC section."""
    return countries.compute_grant_delay(open_store(spark, data_dir), selection)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: Selection = FEATURED_SELECTION
) -> DataFrame:
    """Compute all six dashboard count panels together for one selection."""
    return dashboard.build_panels(open_store(spark, data_dir), selection)


def forecast_volume(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Forecast five years of patent volume with a linear trend and a fixed +/-10% band."""
    return forecasts.forecast_total_volume(open_store(spark, data_dir), selection)


def forecast_by_country_section(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Forecast five years of patent volume by country and CPC section."""
    return forecasts.forecast_by_country_and_section(
        open_store(spark, data_dir), selection
    )


def sector_growth_forest(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Forecast each CPC section's growth to 2027 with a random forest."""
    return forecasts.forecast_random_forest_growth(
        open_store(spark, data_dir), selection
    )


def sector_growth_linear(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Forecast each CPC section's growth to 2027 with a linear trend."""
    return forecasts.forecast_linear_growth(open_store(spark, data_dir), selection)


def country_trajectory_features(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute each country's mean yearly volume since 2015 and its growth versus earlier years."""
    return trajectories.features(
        trajectories.country_years(open_store(spark, data_dir), selection)
    )


def country_clusters(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Group countries into four labelled clusters by volume and growth."""
    return trajectories.clusters(
        trajectories.country_years(open_store(spark, data_dir), selection)
    )


def monthly_anomalies(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Score each month against three baselines and flag the top 5% of scores per baseline."""
    return anomalies.score_with_baselines(open_store(spark, data_dir), years)


def anomalous_months(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return only the months flagged as anomalous by a baseline, for alerting."""
    return anomalies.filter_anomalies(monthly_anomalies(spark, data_dir, years))


def monthly_anomalies_autoencoder(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Score each month by autoencoder reconstruction error and flag the top 5% of scores."""
    return anomalies.score_with_autoencoder(open_store(spark, data_dir), years)


def approx_country_output(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Estimate patent counts by country and year using theta sketches."""
    return estimates.country_output(open_store(spark, data_dir), selection)


def approx_active_inventors(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Estimate active inventor counts by year and CPC section, with deduplicated totals."""
    return estimates.estimate_active_inventors(open_store(spark, data_dir), years)


def approx_grant_delay_quantiles(
    spark: SparkSession, data_dir: str, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Estimate p50, p90 and p99 of the days from filing to publication by year and CPC section."""
    return estimates.estimate_delay_quantiles(open_store(spark, data_dir), years)
