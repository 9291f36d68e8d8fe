"""The dashboard's queries over gold: selection filters and the tables behind its charts.

Filters are plain ``where`` clauses on columns of gold, so when gold is read
from Parquet they reach the scan as pushed filters. Charts get the rows they
plot, never a collected frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.ranking import global_rank, shared_rank
from wattline.operators.stats import histogram

# The countries the dashboard preselects.
DEFAULT_COUNTRIES = ("Turkey", "Germany", "United States")


def filter_years(gold: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with lo <= year <= hi; an omitted end is the data's own end."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("year") >= F.lit(int(lo)))
    if hi is not None:
        cond = cond & (F.col("year") <= F.lit(int(hi)))
    return gold.where(cond)


def filter_countries(gold: DataFrame, countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Rows of the listed countries, matched exactly; an empty list keeps all."""
    countries = list(countries)
    if not countries:
        return gold
    return gold.where(F.col("country").isin(countries))


def selection(
    gold: DataFrame,
    lo: int | None = None,
    hi: int | None = None,
    countries: Sequence[str] = DEFAULT_COUNTRIES,
) -> DataFrame:
    """The dashboard's current selection: a year range and a country list."""
    return filter_countries(filter_years(gold, lo, hi), countries)


def year_bounds(gold: DataFrame) -> DataFrame:
    """First and last year, one row (NULLs for empty input)."""
    return gold.agg(F.min("year").cast("int").alias("min_year"), F.max("year").cast("int").alias("max_year"))


def country_list(gold: DataFrame) -> DataFrame:
    """Distinct country texts with their position in code-point order."""
    distinct = gold.select("country").distinct()
    return global_rank(distinct, [F.col("country")], name="position").select("country", "position")


def country_trend(sel: DataFrame) -> DataFrame:
    """Raw (country, year, carbon intensity) points; nothing averaged."""
    return sel.select("country", F.col("year").cast("int").alias("year"), "carbon_intensity_elec")


def income_vs_efficiency(sel: DataFrame) -> DataFrame:
    """One point per selected row: income, efficiency and population."""
    return sel.select("country", "gdp_per_capita", "energy_efficiency_score", "population")


def country_histogram(sel: DataFrame, value: str = "renewable_ratio", bins: int = 30) -> DataFrame:
    """Per-country histogram on edges shared by the whole selection."""
    return histogram(sel, value, bins, group=("country",), edges_from=sel)


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """Number of rows, one row."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def carbon_risk_ranking(figures: DataFrame) -> DataFrame:
    """Countries ranked by carbon risk within each year, the riskiest first, with the change since the year before.

    Rows with a carbon intensity or generation of 0 are left out: that is how missing
    figures are stored, so their risk is unknown. Equal scores share a rank.
    """
    known = figures.where("carbon_intensity_elec != 0 AND electricity_generation != 0").select("country", "year", "carbon_risk_score")
    ranked = shared_rank(known, "year", "carbon_risk_score", "country")
    before = ranked.select("country", (F.col("year") + 1).alias("year"), F.col("carbon_risk_score").alias("score_before"))
    change = F.col("carbon_risk_score") - F.col("score_before")
    return ranked.join(before, ["country", "year"], "left").select("country", "year", "carbon_risk_score", "rank", change.alias("score_change"))
