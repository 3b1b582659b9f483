"""Tests for selection filters, materialised summaries, and analyses with no SQL equivalent."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_add, lit, make_date, when

from patentloom import schemas
from patentloom.analytics import (
    anomalies,
    companies,
    countries,
    dashboard,
    estimates,
    forecasts,
    indicators,
    inventors,
    trajectories,
    volume,
)
from patentloom.functions.dates import YearRange
from patentloom.operators.actions import create_local_df
from patentloom.plans.summaries import refresh
from patentloom.store import records
from patentloom.store.bucketed import publish_bucketed
from patentloom.store.selection import DEFAULT_SELECTION, Selection
from patentloom.store.sql import LATEST_FILING_DETAILS
from patentloom.store.tables import Store, open_store, create_writable_copy
from patentloom.text.keywords import keyword_trends
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_store,
    patent,
    get_query_plan,
    rows,
)

SELECTIONS = [
    DEFAULT_SELECTION,
    Selection(sections=["G", "Y"]),
    Selection(YearRange(2008, 2019), countries=["US", "CN", ""]),
    Selection(YearRange(2008, 2019), ["US", "JP"], ["H", "Y"]),
]


def make_yearly_store(spark, **sections: dict[int, int]) -> Store:
    """Build a store containing only the yearly summary, from each section's counts by year."""
    table = schemas.YEARLY_SUMMARY
    counts = [
        (year, name, "ALL", n)
        for name in sections
        for year, n in sections[name].items()
    ]
    return replace(make_store(spark, patent_yearly_summary=counts), summaries=[table])


def make_monthly_store(spark, counts) -> Store:
    months = [
        date(2004 + index // 12, index % 12 + 1, 1) for index in range(len(counts))
    ]
    store = make_store(
        spark, monthly_volume_summary=list(zip(months, map(int, counts)))
    )
    return replace(store, summaries=[schemas.MONTHLY_SUMMARY])


@pytest.fixture(scope="module")
def summarised(spark, odd_dir):
    warehouse = create_writable_copy(spark, odd_dir)
    refresh(warehouse)
    return open_store(spark, warehouse.root)


@pytest.mark.parametrize("selection", SELECTIONS)
@pytest.mark.parametrize(
    "analysis", [volume.annual, countries.per_year, countries.heatmap]
)
def test_summaries_avoid_scanning_base_tables(
    spark, odd_dir, summarised, analysis, selection
):
    result = analysis(summarised, selection)
    assert not [file for file in result.inputFiles() if odd_dir in file]
    assert_rows_equal(result, analysis(open_store(spark, odd_dir), selection).collect())


@pytest.mark.parametrize("selection", SELECTIONS)
def test_dashboard_panels_match_standalone_analyses(spark, odd_dir, selection):
    store = open_store(spark, odd_dir)
    panels = dashboard.build_panels(store, selection).collect()

    def get_panel(name: str, *columns: str) -> list[tuple]:
        return [
            tuple(row[c] for c in (*columns, "count"))
            for row in panels
            if row.panel == name
        ]

    assert_rows_equal(
        volume.annual(store, selection).drop("yoy_growth"), get_panel("volume", "year")
    )
    assert_rows_equal(
        volume.per_section(store, selection),
        get_panel("technology", "year", "category"),
    )
    assert_rows_equal(
        countries.count_by_section(store, selection),
        get_panel("heatmap", "country", "category"),
    )
    all_sections = replace(selection, sections=())
    assert_rows_equal(
        countries.count_by_country(store, all_sections),
        get_panel("countries", "country"),
    )
    assert_rows_equal(
        volume.green(store, selection).drop("co2_emissions_mt"),
        get_panel("green", "year"),
    )
    assert_rows_equal(
        companies.type_trend(store, selection),
        get_panel("assignee_type", "year", "category"),
    )


def test_patent_in_two_selected_countries_counts_twice_per_year_but_once_per_month(
    spark,
):
    store = make_store(
        spark,
        patents=[patent("1"), patent("2")],
        inventors=[("a", "A", "US"), ("b", "B", "US"), ("c", "C", "CN")],
        patent_inventors=[("1", "a"), ("1", "b"), ("1", "c")],
    )
    selection = Selection(countries=["US", "CN"])
    assert rows(volume.annual(store, selection)) == [(2010, 2, None)]
    assert rows(volume.count_by_month(store, selection)) == [(date(2010, 1, 1), 1)]


def test_mean_team_size_rounds_half_up(spark):
    patents = [patent(str(key)) for key in range(8)]
    store = make_store(spark, patents=patents, patent_inventors=[("0", "a")])
    assert rows(inventors.summarise_teams_and_ownership(store)) == [
        (2010, 8, 0.13, 0, 8)
    ]


def test_selection_rejects_bare_string_for_countries():
    with pytest.raises(TypeError):
        Selection(countries="US")


def test_selection_pushes_down_predicates_and_prunes_columns(spark, sample_dir):
    plan = get_query_plan(
        countries.per_year(open_store(spark, sample_dir), SELECTIONS[-1])
    )
    assert "GreaterThanOrEqual(filing_date,2008-01-01)" in plan
    assert "In(cpc_section, [H,Y])" in plan and "In(country, [JP,US])" in plan
    assert "title" not in plan and "full_name" not in plan


def test_bucketed_store_joins_patents_without_shuffle(spark, odd_dir, no_broadcasts):
    unbucketed_store = open_store(spark, odd_dir)
    publish_bucketed(spark, unbucketed_store.read, "odd", buckets=4)
    for analysis in (companies.type_trend, keyword_trends):
        result = analysis(open_store(spark, "catalog:odd"))
        assert "hashpartitioning(patent_id" in get_query_plan(
            analysis(unbucketed_store)
        )
        assert "hashpartitioning(patent_id" not in get_query_plan(result)
        assert_rows_equal(result, analysis(unbucketed_store).collect())


@pytest.mark.parametrize("limit", [1, 7, 5000])
def test_latest_details_limit_pushdown_preserves_results(spark, odd_dir, limit):
    statement = LATEST_FILING_DETAILS.replace("LIMIT 100", f"LIMIT {limit}")
    result = records.get_latest_details(open_store(spark, odd_dir), limit)
    assert_matches_sql(result, odd_dir, statement)


def test_search_treats_wildcards_as_literals(spark):
    store = make_store(
        spark,
        patents=[patent("1"), patent("2")],
        g_abstract=[
            ("1", "filler " * 9000 + "Á 5%_.*"),
            ("2", "á 5 xyz"),
            ("3", "á 5%_.*"),
        ],
    )
    assert [row.patent_id for row in records.search(store, "á 5%_.*").collect()] == [
        "1"
    ]


def test_correlation_with_gdp(spark, odd_dir):
    def correlate(**gdp: float) -> list:
        gdp_df = create_local_df(spark, gdp.items(), indicators.GDP.schema)
        return indicators.correlate_patents_with_gdp(
            open_store(spark, odd_dir), gdp_df
        ).collect()

    result = correlate(US=25.0, CN=18.0, DE=4.0, XX=1.0)
    pairs = [(row["count"], row.gdp_trillions) for row in result if row.gdp_trillions]
    expected = np.corrcoef(*zip(*pairs))[0, 1]
    assert len(pairs) == 3 < len(result)
    assert all(row[-2:] == pytest.approx((expected, expected**2)) for row in result)
    for undefined_result in (correlate(US=1.0), correlate(US=0.1, CN=0.1, DE=0.1)):
        assert {row.correlation for row in undefined_result} == {None}


def test_research_spending_is_lagged_by_calendar_years(spark):
    store = make_store(
        spark,
        patents=[patent("1")],
        inventors=[("a", "A", "US")],
        patent_inventors=[("1", "a")],
    )
    spending_rows = [("US", 2007, 1.5), ("US", 2010, 2.5), ("CN", 2008, 9.0)]
    spending_df = create_local_df(
        spark, spending_rows, indicators.RESEARCH_SPENDING.schema
    )
    assert rows(indicators.join_research_spending(store, spending_df)) == [
        (2010, "US", 1, 2.5, None)
    ]
    assert rows(indicators.join_research_spending(store, spending_df, 3)) == [
        (2010, "US", 1, 2.5, 1.5)
    ]


def test_forecast_from_single_year_is_flat(spark):
    forecast_df = forecasts.forecast_total_volume(
        make_yearly_store(spark, G={2010: 40}), horizon=2
    )
    assert_rows_equal(forecast_df, [(2011, 40.0, 36.0, 44.0), (2012, 40.0, 36.0, 44.0)])


def test_random_forest_approximates_mean_of_reference_trees(spark):
    def predict_with_tree(points: list[tuple], year: int) -> float:
        if len({count for _, count in points}) == 1:
            return points[0][1]

        def split_at(threshold: float) -> list[list[tuple]]:
            return [
                [point for point in points if (point[0] > threshold) == side]
                for side in (0, 1)
            ]

        years = sorted({point[0] for point in points})
        thresholds = [(low + high) / 2 for low, high in zip(years, years[1:])]
        best_threshold = min(
            thresholds,
            key=lambda t: sum(
                np.var(child, axis=0)[1] * len(child) for child in split_at(t)
            ),
        )
        return predict_with_tree(split_at(best_threshold)[year > best_threshold], year)

    series = {2005: 10, 2008: 90, 2009: 30, 2015: 70, 2020: 20, 2021: 50}
    samples = (
        np.random.default_rng(0)
        .choice(list(series.items()), (2000, len(series)))
        .tolist()
    )
    store = make_yearly_store(spark, G=series, H={2010: 1})
    for year in (2012, 2027):
        (result,) = forecasts.forecast_random_forest_growth(
            store, target_year=year, trees=5000
        ).collect()
        expected = np.mean([predict_with_tree(sample, year) for sample in samples])
        assert result.predicted_count == pytest.approx(expected, abs=1.5)


def test_random_forest_prediction_stays_near_latest_count(spark):
    spikes = {
        f"{n}": dict.fromkeys(range(2025 - n, 2024), 1) | {2024: 101}
        for n in range(5, 22)
    }
    predictions = forecasts.forecast_random_forest_growth(
        make_yearly_store(spark, **spikes)
    ).collect()
    assert len(predictions) == len(spikes)
    assert all(50 < row.predicted_count < 101 for row in predictions)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_clusters_converge_and_are_labelled_by_volume(spark, request, tables):
    members = defaultdict(list)
    counts_df = trajectories.country_years(
        open_store(spark, request.getfixturevalue(tables))
    )
    for row in trajectories.clusters(counts_df).collect():
        members[row.cluster, row.cluster_name].append((row.volume, row.growth))
    centroids = {
        cluster: np.mean(points, axis=0) for cluster, points in members.items()
    }

    assert sorted(centroids, key=lambda cluster: -centroids[cluster][0]) == list(
        trajectories.CLUSTERS
    )
    for cluster, points in members.items():
        for point in points:
            assert (
                min(
                    centroids,
                    key=lambda other: np.linalg.norm(centroids[other] - point),
                )
                == cluster
            )


@pytest.mark.parametrize(
    ("years", "expected"),
    [
        ([2016], []),
        ([2005, 2006], [("US", 0.0, 0.0)]),
        ([2016, 2020], [("US", 3.0, 0.0)]),
    ],
)
def test_trajectory_features_with_missing_period(spark, years, expected):
    counts = [("US", year, 3) for year in years]
    counts_df = create_local_df(spark, counts, "country string, year int, count bigint")
    assert rows(trajectories.features(counts_df)) == expected


@pytest.mark.parametrize("scale", [1, 100_000])
def test_autoencoder_detects_injected_anomalies_in_trending_series(spark, scale):
    counts = (
        np.random.default_rng(1)
        .poisson(np.linspace(200, 900, 240) * scale)
        .astype(float)
    )
    anomaly_multipliers = {5: 2.0, 60: 0.3, 130: 1.5, 239: 0.6}
    counts[list(anomaly_multipliers)] *= list(anomaly_multipliers.values())

    scored_rows = sorted(
        anomalies.score_with_autoencoder(make_monthly_store(spark, counts)).collect()
    )
    scores = np.array([row.anomaly_score for row in scored_rows])
    assert set(np.argsort(-scores)[: len(anomaly_multipliers)]) == set(
        anomaly_multipliers
    )
    assert sum(row.is_anomaly for row in scored_rows) == 12
    assert np.median(scores / counts) < 0.05


@pytest.mark.parametrize("counts", [[], [7], [7] * 30])
def test_constant_series_has_no_anomalies(spark, counts):
    store = make_monthly_store(spark, counts)
    assert anomalies.score_with_autoencoder(store).count() == len(counts)
    assert anomalies.filter_anomalies(anomalies.score_with_autoencoder(store)).isEmpty()
    assert anomalies.filter_anomalies(anomalies.score_with_baselines(store)).isEmpty()


@pytest.fixture(scope="module")
def crowded_store(spark):
    """Build a store with enough patents and inventors per group to put sketches in estimation mode."""
    row_id = col("id")
    filing_date = make_date(2010 + row_id % 2, lit(1), lit(1))
    patents_df = spark.range(150_000).select(
        row_id.cast("string").alias("patent_id"),
        filing_date.alias("filing_date"),
        date_add(filing_date, (row_id * row_id % 2003 - 100).cast("int")).alias(
            "publication_date"
        ),
        when(row_id % 1000 < 2, "Y").otherwise("G").alias("cpc_section"),
    )
    links_df = spark.range(300_000).selectExpr(
        "string(id % 150000) AS patent_id", "string(id * 7 % 90001) AS inventor_id"
    )
    inventors_df = spark.range(90_001).selectExpr(
        "string(id) AS inventor_id", "if(id < 9, 'IS', 'US') AS country"
    )
    return Store.of(
        {
            schemas.PATENTS: patents_df,
            schemas.PATENT_INVENTORS: links_df,
            schemas.INVENTORS: inventors_df,
        }
    )


def assert_close(estimated_df, exact_df):
    expected = {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=3) for row in rows(exact_df)
    }
    assert {row[:-1]: row[-1] for row in rows(estimated_df)} == expected


def get_classified_patents(store: Store):
    return store.patents.filter(
        "year(filing_date) BETWEEN 2004 AND 2024 AND cpc_section != ''"
    )


@pytest.fixture(params=["crowded_store", "odd_dir", "empty_dir"])
def store(spark, request) -> Store:
    source = request.getfixturevalue(request.param)
    return source if isinstance(source, Store) else open_store(spark, source)


def test_estimated_country_output(store):
    assert_close(estimates.country_output(store), countries.per_year(store))


def test_active_inventor_estimates_approximate_distinct_counts(store):
    filings_df = get_classified_patents(store).join(store.patent_inventors, "patent_id")
    exact_df = filings_df.cube(F.year("filing_date"), "cpc_section").agg(
        count_distinct("inventor_id")
    )
    assert_close(estimates.estimate_active_inventors(store), exact_df)


def test_estimated_quantiles_are_within_rank_error_tolerance(store):
    delays = defaultdict(list)
    dates_df = get_classified_patents(store).select(
        "filing_date", "publication_date", "cpc_section"
    )
    for filed, published, section in dates_df.dropna().collect():
        delays[filed.year, section].append((published - filed).days)

    result = estimates.estimate_delay_quantiles(store).collect()
    assert {row[:2]: row.patent_count for row in result} == {
        k: len(v) for k, v in delays.items()
    }
    for row in result:
        days = np.array(delays[row[:2]])
        for name, quantile in estimates.DELAY_QUANTILES.items():
            assert row[name] in days
            assert (
                np.mean(days < row[name]) - 0.01
                <= quantile
                <= np.mean(days <= row[name]) + 0.01
            )
