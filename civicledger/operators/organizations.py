"""Organisations across all their roles in current works.

The source names an organisation by tax id in one place and by name alone in
another.  Records with a tax id are one organisation per id.  Those with a name
only join the organisation with that name, if exactly one with a tax id has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.functions import digits_only, normalize_text, organization_key

ROLES = ("responsible", "transferor", "recipient", "executor", "supplier")


def unite_names_with_ids(rows: DataFrame) -> DataFrame:
    """Replaces the key of organisations known by name only with that of the one tax id of this name.

    ``rows`` has ``organization_key``, ``organization_name`` and ``tax_id`` (14 digits, else null).  Only distinct
    pairs of name and id are compared, so the table to join is as small as the list of organisations.
    """
    name = F.col("organization_name")
    ids = (
        rows.filter(F.col("tax_id").isNotNull() & normalize_text(name).isNotNull())
        .groupBy(organization_key(F.lit(None), name).alias("name_key"))
        .agg(F.min("organization_key").alias("id_key"), F.max("organization_key").alias("other"))
        .filter("id_key = other")
        .select("name_key", "id_key")
    )
    # Keys made from a tax id never equal one made from a name, so only records without an id find a partner.
    joined = rows.join(ids, F.col("organization_key") == F.col("name_key"), "left")
    return joined.withColumn("organization_key", F.coalesce("id_key", "organization_key")).drop("name_key", "id_key")


def organization_profile(participants: DataFrame, contracts: DataFrame, market: DataFrame) -> DataFrame:
    """One row per organisation: projects in each role, money planned where it is responsible and contracted from it.

    ``participants``, ``contracts`` and ``market`` (one row per project) are rows of the current load.  Contracts
    without any supplier are left out.
    """
    suppliers = contracts.filter("supplier_name is not null or supplier_cnpj is not null").select(
        F.col("supplier_key").alias("organization_key"),
        F.col("supplier_name").alias("organization_name"),
        F.col("supplier_cnpj").alias("organization_cnpj"),
        F.lit("supplier").alias("role"),
        "project_id",
        "global_value",
    )
    digits = digits_only(F.col("organization_cnpj"))
    rows = participants.select(*suppliers.columns[:-1]).unionByName(suppliers, allowMissingColumns=True)
    rows = rows.withColumn("tax_id", F.when(F.length(digits) == 14, digits))
    per_project = (
        unite_names_with_ids(rows)
        .groupBy("organization_key", "project_id")
        .agg(
            F.max("organization_name").alias("organization_name"),
            F.max("tax_id").alias("tax_id"),
            *[F.bool_or(F.col("role") == role).alias(role) for role in ROLES],
            F.sum("global_value").alias("contracted"),
        )
    )
    planned = market.select("project_id", F.col("planned_investment_amount").alias("planned"))
    return (
        per_project.join(planned, "project_id", "left")
        .groupBy("organization_key")
        .agg(
            F.max("organization_name").alias("organization_name"),
            F.max("tax_id").alias("organization_cnpj"),
            *[F.count_if(role).alias(f"{role}_projects") for role in ROLES],
            F.count("project_id").alias("project_count"),
            F.sum(F.when(F.col("responsible"), F.col("planned"))).cast("decimal(38,6)").alias("planned"),
            F.sum("contracted").cast("decimal(38,6)").alias("contracted"),
        )
    )
