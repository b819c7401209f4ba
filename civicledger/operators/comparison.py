"""Money of public works side by side: planned, contracted, committed, settled and paid.

The five measures come from three tables of different grain.  Each is added up
per project first, so a project with many contracts, commitments and places
still counts once in every group.  The measures describe stages of the same
money and are never added to each other.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("planned", "contracted", "committed", "settled", "paid")


def sums(names: tuple[str, ...]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def financial_comparison(market: DataFrame, contracts: DataFrame, commitments: DataFrame, locations: DataFrame) -> DataFrame:
    """Each measure by organisation, status, registration year and municipality, all in one pass.

    ``market``: one row per current project; ``contracts``: rows of the current load; ``commitments``: totals per
    project; ``locations``: geometry and pin rows.  A project counts fully in each of its municipalities, and in the
    null group when it has no place.
    """
    contracted = contracts.groupBy("project_id").agg(F.sum("global_value").alias("contracted"))
    places = (
        locations.filter("row_type = 'geometry'")
        .groupBy("project_id")
        .agg(F.collect_set(F.struct("municipality_name")).alias("places"))
    )
    projects = (
        market.select("*", F.col("planned_investment_amount").alias("planned"))
        .join(contracted, "project_id", "left")
        .join(commitments.select("project_id", "committed", "settled", "paid"), "project_id", "left")
        .join(places, "project_id", "left")
    )

    def group(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("value"))

    nowhere = F.array(F.struct(F.lit(None).cast("string").alias("municipality_name")))
    groups = F.concat(
        F.array(
            group("organization", F.col("organization_name")),
            group("status", F.col("source_status")),
            group("registration_year", F.col("registration_year")),
        ),
        F.transform(F.coalesce("places", nowhere), lambda place: group("municipality", place["municipality_name"])),
    )
    return (
        projects.select(F.explode(groups).alias("group"), *MEASURES)
        .groupBy("group.dimension", "group.value")
        .agg(F.count("*").alias("project_count"), *sums(MEASURES))
    )


LEVELS = ("uf_principal", "nature_intervention", "species_intervention")
LEVEL_NAMES = {0: "species", 1: "nature", 3: "uf", 7: "country"}  # by the columns that a total leaves out, as bits


def level_totals(rows: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` per species of intervention, per nature, per state and for the country, told apart by ``level``."""
    names = F.create_map(*[F.lit(x) for pair in LEVEL_NAMES.items() for x in pair])
    return rows.rollup(*LEVELS).agg(names[F.grouping_id().cast("int")].alias("level"), *totals)


def national_comparison(
    projects: DataFrame, investments: DataFrame, geometries: DataFrame, contracts: DataFrame, commitments: DataFrame
) -> DataFrame:
    """Works and money of the whole country, by state, nature and species of intervention, with totals on each level.

    All tables hold the rows of one load, whatever their scope.  Records without a project in that load are left out.
    """
    planned = investments.groupBy("source_record_hash").agg(F.sum("amount").alias("planned"))
    contracted = contracts.groupBy("project_id").agg(F.sum("global_value").alias("contracted"))
    spent = commitments.groupBy("project_id").agg(*sums(("committed", "settled", "paid")))
    money = (
        projects.select("project_id", "source_record_hash", *LEVELS)
        .join(planned, "source_record_hash", "left")
        .join(contracted, "project_id", "left")
        .join(spent, "project_id", "left")
    )
    places = projects.select("project_id", *LEVELS).join(geometries.select("project_id", "ibge_code"), "project_id")
    keys = ("level", *LEVELS)
    municipalities = level_totals(places, F.count_distinct("ibge_code").alias("municipality_count"))
    there = municipalities.select("municipality_count", *[F.col(key).alias(f"{key}_there") for key in keys])
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"{key}_there")) for key in keys])
    return (
        level_totals(money, F.count("*").alias("project_count"), *sums(MEASURES))
        .join(there, same, "left")
        .select(*keys, "project_count", F.coalesce("municipality_count", F.lit(0)).alias("municipality_count"), *MEASURES)
    )
