"""What changed between loads: versions of each project, and two loads side by side.

Every load re-reads the whole source, so a project has one row per load it
appears in.  Loads are compared through their place in time; a project's rows
never leave its own group, whose size is the number of loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger.operators.current import of_current, project_investment_totals

LOAD_TIME = ("finished_at", "source_updated_at", "ingestion_id")

VERSION_FIELDS = ("source_status", "organization_key", "planned_investment_amount")
COMPARED_FIELDS = (
    "project_name",
    "source_status",
    "organization_name",
    "organization_cnpj",
    "registration_date",
    "registration_year",
    "feasibility_study_indicator",
    "planned_investment_amount",
)


def ordered_loads(runs: DataFrame, resources: DataFrame, resource: str) -> DataFrame:
    """Succeeded loads in which ``resource`` succeeded too, numbered from the oldest, each with the one before and after.

    Returns ``place, ingestion_id, finished_at, previous_ingestion_id, next_finished_at, is_last``.  The run table has
    one row per load, so its single window is small at any data size.
    """
    complete = resources.filter((F.col("status") == "succeeded") & (F.col("resource_name") == resource))
    in_time = Window.orderBy(*[F.col(c).asc_nulls_last() for c in LOAD_TIME])
    return (
        runs.filter("status = 'succeeded'")
        .join(complete.select("ingestion_id"), "ingestion_id", "left_semi")
        .select(
            F.row_number().over(in_time).alias("place"),
            "ingestion_id",
            "finished_at",
            F.lag("ingestion_id").over(in_time).alias("previous_ingestion_id"),
            F.lead("finished_at").over(in_time).alias("next_finished_at"),
            F.lead("ingestion_id").over(in_time).isNull().alias("is_last"),
        )
    )


def with_amounts(projects: DataFrame, investments: DataFrame) -> DataFrame:
    """Each project row with the exact total of its planned investment in that load."""
    return projects.join(project_investment_totals(investments), ["ingestion_id", "project_id"], "left")


def project_history(projects: DataFrame, investments: DataFrame, loads: DataFrame) -> DataFrame:
    """Periods in which a project's status, organisation and planned investment stayed the same.

    ``projects`` and ``investments``: facts of all loads; ``loads``: :func:`ordered_loads`.  A version ends when a value
    changes or the project is missing from a load; one that returns starts a new version, changed or not.
    """
    own = Window.partitionBy("project_id").orderBy("place")
    same = F.lag("place").over(own) == F.col("place") - 1
    for name in VERSION_FIELDS:
        same = same & F.lag(name).over(own).eqNullSafe(F.col(name))
    rows = with_amounts(projects, investments).select("ingestion_id", "project_id", *VERSION_FIELDS).join(loads, "ingestion_id")
    versions = (
        rows.withColumn("starts", F.when(same, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(own).cast("int"))
        .groupBy("project_id", "version", *VERSION_FIELDS)
        .agg(
            F.min(F.struct("place", "ingestion_id", "finished_at")).alias("first"),
            F.max(F.struct("place", "ingestion_id", "next_finished_at", "is_last")).alias("last"),
        )
    )
    follows = F.lead("first.place").over(Window.partitionBy("project_id").orderBy("version")) == F.col("last.place") + 1
    return versions.select(
        "project_id",
        "version",
        *VERSION_FIELDS,
        F.col("first.ingestion_id").alias("first_ingestion_id"),
        F.col("last.ingestion_id").alias("last_ingestion_id"),
        F.col("first.finished_at").alias("valid_from"),
        F.col("last.next_finished_at").alias("valid_to"),
        F.when(~F.col("last.is_last"), F.when(follows, "change").otherwise("absence")).alias("ended_by"),
    )


def differing(before: str, after: str, fields: tuple[str, ...]) -> Column:
    """Names of the ``fields`` that differ between two struct columns, in ascending order; null equals null."""
    names = [F.when(~F.col(f"{before}.{f}").eqNullSafe(F.col(f"{after}.{f}")), f) for f in sorted(fields)]
    return F.array_compact(F.array(*names))


def snapshot_changes(projects: DataFrame, investments: DataFrame, previous: DataFrame, current: DataFrame) -> DataFrame:
    """Projects added, removed or changed between two loads, with the names of the attributes that differ.

    ``previous`` and ``current`` have at most one row each, with the load's ``ingestion_id``.  Without a previous load
    there is nothing to compare, and no row comes back.
    """

    def side(load: DataFrame, name: str) -> DataFrame:
        rows = with_amounts(of_current(projects, load), of_current(investments, load))
        return rows.select("project_id", F.struct(*COMPARED_FIELDS).alias(name))

    both = side(previous, "before").join(side(current, "after"), "project_id", "full_outer")
    is_comparable = previous.select(F.count("*") > 0).scalar()
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    fields = F.when(change == "changed", differing("before", "after", COMPARED_FIELDS)).otherwise(F.array().cast("array<string>"))
    return (
        both.filter(is_comparable)
        .select(
            "project_id",
            change.alias("change"),
            fields.alias("changed_fields"),
            F.col("before.source_status").alias("previous_status"),
            F.col("after.source_status").alias("current_status"),
            F.col("before.planned_investment_amount").alias("previous_amount"),
            F.col("after.planned_investment_amount").alias("current_amount"),
        )
        .filter((F.col("change") != "changed") | (F.size("changed_fields") > 0))
    )


def resource_changes(tables: dict[str, tuple[str, DataFrame, list[Column]]], runs: DataFrame, resources: DataFrame) -> DataFrame:
    """:func:`record_changes` of several tables, each given by its resource, its rows and what identifies a row."""
    return reduce(
        DataFrame.unionByName,
        [
            record_changes(rows, identity, ordered_loads(runs, resources, resource)).select(F.lit(name).alias("table_name"), "*")
            for name, (resource, rows, identity) in tables.items()
        ],
    )


def record_changes(records: DataFrame, identity: list[Column], loads: DataFrame) -> DataFrame:
    """Per load, the records that it added, changed, removed or left as they were since the load before.

    ``records`` has ``ingestion_id``, ``source_record_hash`` and one row per load and ``identity``.
    """
    placed = records.join(loads.select("ingestion_id", "place"), "ingestion_id").select(
        F.struct(*identity).alias("identity"), "place", F.col("source_record_hash").alias("hash")
    )
    # A record takes part in its own load, and in the next one as what was there before.
    sides = placed.select("identity", F.explode(F.array("place", F.col("place") + 1)).alias("at"), "place", "hash")
    met = sides.groupBy("identity", "at").agg(
        F.max(F.when(F.col("place") == F.col("at"), F.col("hash"))).alias("now"),
        F.max(F.when(F.col("place") < F.col("at"), F.col("hash"))).alias("before"),
    )
    now, before = F.col("now"), F.col("before")
    counts = met.groupBy(F.col("at").alias("place")).agg(
        F.count_if(before.isNull()).alias("added"),
        F.count_if(now.isNull()).alias("removed"),
        F.count_if(now != before).alias("changed"),
        F.count_if(now == before).alias("unchanged"),
    )
    names = ("added", "removed", "changed", "unchanged")
    return loads.join(counts, "place", "left").select(
        "ingestion_id", "previous_ingestion_id", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in names]
    )
