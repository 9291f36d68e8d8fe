"""Dashboard and profiling jobs over gold.

Each job reads the message topic, refines it to gold in batch and answers one
of the dashboard's or the analysis job's questions. Selection parameters
default to the dashboard's initial state: the full year range and the three
preselected countries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import dashboard, stats
from wattline.operators.models import FEATURES, LABEL
from wattline.plans.refine_jobs import gold

# The columns the analysis job profiles.
PROFILE_COLUMNS = ("gdp_per_capita", "renewable_ratio", "carbon_intensity_elec")

# Percentiles reported for the renewable ratio.
QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _selection(spark: SparkSession, tables_dir: str, lo=None, hi=None,
               countries: Sequence[str] = dashboard.DEFAULT_COUNTRIES) -> DataFrame:
    return dashboard.selection(gold(spark, tables_dir), lo, hi, countries)


def renewable_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """30-bin histogram of the renewable ratio over gold, empty bins kept."""
    return stats.histogram(gold(spark, tables_dir), "renewable_ratio", bins)


def renewable_density(spark: SparkSession, tables_dir: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Kernel density of the renewable ratio on 200 points, scaled to the 30-bin histogram."""
    return stats.kde_curve(gold(spark, tables_dir), "renewable_ratio", bins, points)


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the five model features and the label."""
    return stats.correlation_matrix(gold(spark, tables_dir), [*FEATURES, LABEL])


def summary_stats(spark: SparkSession, tables_dir: str, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample stddev, min and max of the profiled gold columns."""
    return stats.summary_stats(gold(spark, tables_dir), list(columns))


def yearly_mean_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean carbon intensity per year."""
    return stats.grouped_mean(gold(spark, tables_dir), "year", "carbon_intensity_elec", "mean_carbon_intensity")


def approx_country_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct country texts in gold."""
    return stats.approx_distinct(gold(spark, tables_dir), "country").select(
        F.col("n_country_approx").alias("n_countries")
    )


def approx_renewable_quantiles(spark: SparkSession, tables_dir: str, probs: Sequence[float] = QUANTILE_PROBS) -> DataFrame:
    """Approximate percentiles of the renewable ratio."""
    return stats.approx_quantiles(gold(spark, tables_dir), "renewable_ratio", probs)


def year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year in gold."""
    return dashboard.year_bounds(gold(spark, tables_dir))


def country_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct countries in code-point order with their position."""
    return dashboard.country_list(gold(spark, tables_dir))


def filter_years(spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Gold rows within a year range (default: all years)."""
    return dashboard.filter_years(gold(spark, tables_dir), lo, hi)


def filter_countries(spark: SparkSession, tables_dir: str,
                     countries: Sequence[str] = dashboard.DEFAULT_COUNTRIES) -> DataFrame:
    """Gold rows of the listed countries (empty list: all)."""
    return dashboard.filter_countries(gold(spark, tables_dir), countries)


def dashboard_selection(spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None,
                        countries: Sequence[str] = dashboard.DEFAULT_COUNTRIES) -> DataFrame:
    """The dashboard's selection: a year range and a country list."""
    return _selection(spark, tables_dir, lo, hi, countries)


def country_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carbon intensity by year for the selected countries, raw points."""
    return dashboard.country_trend(_selection(spark, tables_dir))


def income_vs_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDP per capita against efficiency, sized by population, per selected row."""
    return dashboard.income_vs_efficiency(_selection(spark, tables_dir))


def country_renewable_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Per-country renewable-ratio histogram on bins shared by the selection."""
    return dashboard.country_histogram(_selection(spark, tables_dir), "renewable_ratio", bins)


def selection_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the current selection."""
    return dashboard.row_count(_selection(spark, tables_dir))
