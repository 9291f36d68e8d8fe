"""Where electricity comes from, and what drives the emissions of making it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sources of electricity; the panel has a measure ``<source>_electricity`` for each.
SOURCES = ("biofuel", "coal", "gas", "hydro", "nuclear", "oil", "other_renewable", "solar", "wind")

#: Measures that the mix is computed from.
MIX_MEASURES = ("electricity_generation", *(f"{s}_electricity" for s in SOURCES))


def electricity_mix(figures: DataFrame) -> DataFrame:
    """Each source's generation and its share of the total, one row per country, year and source.

    ``figures`` holds one row per country and year. The share is missing where the total is
    missing or 0. Shares are left as they are reported, so they need not add up to 1.
    """
    named = figures.select("country", "year", "electricity_generation", *(F.col(f"{s}_electricity").alias(s) for s in SOURCES))
    sources = named.unpivot(["country", "year", "electricity_generation"], list(SOURCES), "source", "generation")
    share = F.try_divide("generation", "electricity_generation")
    return sources.select("country", "year", "source", "generation", share.alias("share"))


def emission_drivers(panel: DataFrame) -> DataFrame:
    """Each country's change in emissions since the year before, split into four effects that add up to it.

    Emissions are population x income per head x electricity per income x emissions per
    unit of electricity. Each factor's effect is the logarithm of its growth, weighted with
    the logarithmic mean of both years' emissions, which leaves no residual. Repeated rows
    count once. A country and year whose rows contradict each other, or that lack one of
    the four measures or have it at 0 or below, take no part.
    """
    measures = {"e": "greenhouse_gas_emissions", "p": "population", "g": "gdp", "w": "electricity_generation"}
    # A missing measure is kept as NaN, so that it differs from a known one.
    four = F.struct(*(F.coalesce(F.col(m), F.lit(float("nan"))).alias(k) for k, m in measures.items()))
    years = panel.where("country IS NOT NULL AND year IS NOT NULL").groupBy("country", "year")
    years = years.agg(F.min(four).alias("now"), F.max(four).alias("other")).where("now = other").select("country", "year", "now")
    for k in measures:
        years = years.where((F.col(f"now.{k}") > 0) & (F.col(f"now.{k}") < float("inf")))
    before = years.select("country", (F.col("year") + 1).alias("year"), F.col("now").alias("before"))
    now, old = F.col("now"), F.col("before")
    change = now["e"] - old["e"]
    mean = F.when(change == 0, now["e"]).otherwise(change / F.ln(now["e"] / old["e"]))

    def effect(factor) -> Column:
        return mean * F.ln(factor(now) / factor(old))

    return years.join(before, ["country", "year"]).select(
        "country",
        "year",
        change.alias("change"),
        effect(lambda y: y["p"]).alias("population_effect"),
        effect(lambda y: y["g"] / y["p"]).alias("income_effect"),
        effect(lambda y: y["w"] / y["g"]).alias("power_use_effect"),
        effect(lambda y: y["e"] / y["w"]).alias("carbon_effect"),
    )
