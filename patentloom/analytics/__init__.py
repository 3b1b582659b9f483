"""Analytical queries on the store: counts, rankings, comparisons, forecasts and anomalies."""
