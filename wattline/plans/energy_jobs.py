"""Jobs on electricity by source and on the emissions of making it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import energy, refine
from wattline.sources import tables


def electricity_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electricity by source for each country and year, from fields of the newest messages that silver leaves out."""
    return energy.electricity_mix(refine.newest_measures(tables.messages(spark, tables_dir), energy.MIX_MEASURES))


def emission_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved each country's emissions since the year before: population, income, power use or carbon content."""
    return energy.emission_drivers(tables.panel(spark, tables_dir))
