"""Current-snapshot surface: the published load and the views over it.

``current_ingestion`` has at most one row (it ends in ``limit(1)``), so it
is the one relation broadcast by hint everywhere: its size is bounded by
construction, not by data.  When Gold tables are stored partitioned by
``ingestion_id`` the same join prunes partitions at run time.

Children are always aggregated to one row per project *before* they are
joined to a project row, so no view fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.functions import MISSING, hash_key, sentinel
from civicledger.operators.skew import shuffled
from civicledger.sources import EXPECTED_RESOURCES

IN_EXECUTION = "Em execução"

COVERAGE_SECTIONS = ("contract", "commitment", "physical_execution", "status_history", "feasibility_study")


def complete_loads(runs: DataFrame, resources: DataFrame) -> DataFrame:
    """Succeeded loads whose eight expected resources all succeeded, newest first."""
    complete = (
        resources.filter((F.col("status") == "succeeded") & F.col("resource_name").isin(*EXPECTED_RESOURCES))
        .groupBy("ingestion_id")
        .agg(F.count_distinct("resource_name").alias("n"))
        .filter(F.col("n") == len(EXPECTED_RESOURCES))
        .select("ingestion_id")
    )
    return (
        runs.filter(F.col("status") == "succeeded")
        .join(complete, "ingestion_id", "left_semi")
        .orderBy(
            F.col("finished_at").desc_nulls_first(),
            F.col("source_updated_at").desc_nulls_first(),
            F.col("ingestion_id").desc_nulls_first(),
        )
        .select("ingestion_id", "source_updated_at", F.col("finished_at").alias("ingested_at"))
    )


def current_ingestion(runs: DataFrame, resources: DataFrame) -> DataFrame:
    """The published load: the newest complete one (zero or one row)."""
    return complete_loads(runs, resources).limit(1)


def previous_ingestion(runs: DataFrame, resources: DataFrame) -> DataFrame:
    """The complete load before the published one (zero or one row)."""
    return complete_loads(runs, resources).offset(1).limit(1)


def of_current(df: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``df`` that belong to the current load (semi join on the one-row relation)."""
    return df.join(F.broadcast(current.select("ingestion_id")), "ingestion_id", "left_semi")


def _joined_distinct(c: Column) -> Column:
    """Distinct non-null values in binary order joined with `` | ``; null when there are none."""
    return F.nullif(F.array_join(F.array_sort(F.collect_set(c)), " | "), F.lit(""))


def project_investment_totals(investments: DataFrame) -> DataFrame:
    """Exact planned investment per (load, project) from ``fct_planned_investment``."""
    return investments.groupBy("ingestion_id", "project_id").agg(
        F.sum("planned_investment_amount").alias("planned_investment_amount")
    )


def market_overview_current(
    spine: DataFrame,
    investments: DataFrame,
    axis_items: DataFrame,
    locations: DataFrame,
    current: DataFrame,
) -> DataFrame:
    """One row per current project with totals and joined classifications and municipalities."""
    projects = of_current(spine, current)
    key = ["ingestion_id", "project_id"]
    totals = project_investment_totals(of_current(investments, current))
    axis = (
        of_current(axis_items, current)
        .join(shuffled(projects.select(*key)), key, "left_semi")
        .groupBy(*key)
        .agg(
            _joined_distinct(F.col("axis_name")).alias("axis_name"),
            _joined_distinct(F.col("type_name")).alias("type_name"),
            _joined_distinct(F.col("subtype_name")).alias("subtype_name"),
        )
    )
    places = (
        of_current(locations, current)
        .groupBy(*key)
        .agg(
            _joined_distinct(F.col("municipality_name")).alias("municipality_names"),
            _joined_distinct(F.col("ibge_code").cast("string")).alias("ibge_codes"),
        )
    )
    return (
        projects.join(shuffled(totals), key, "left")
        .join(shuffled(axis), key, "left")
        .join(shuffled(places), key, "left")
        .select(
            "project_id",
            "project_name",
            "organization_name",
            "source_status",
            "axis_name",
            "type_name",
            "subtype_name",
            "registration_date",
            "registration_year",
            "planned_investment_amount",
            "municipality_names",
            "ibge_codes",
            "ingestion_id",
        )
    )


def snapshot_metadata_current(
    spine: DataFrame, investments: DataFrame, locations: DataFrame, current: DataFrame
) -> DataFrame:
    """One-row summary of the current load; counts are 0 (the total stays null) when nothing matches."""
    projects = (
        of_current(spine, current)
        .groupBy("ingestion_id")
        .agg(
            F.count(F.lit(1)).alias("project_count"),
            F.count_if(F.col("source_status") == IN_EXECUTION).alias("execution_project_count"),
        )
    )
    invest = (
        of_current(investments, current)
        .groupBy("ingestion_id")
        .agg(
            F.count(F.lit(1)).alias("planned_investment_count"),
            F.sum("planned_investment_amount").alias("planned_investment_amount"),
        )
    )
    places = (
        of_current(locations, current)
        .groupBy("ingestion_id")
        .agg(
            F.count(F.lit(1)).alias("location_count"),
            F.count_distinct("ibge_code").alias("municipality_count"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        current.join(projects, "ingestion_id", "left")
        .join(invest, "ingestion_id", "left")
        .join(places, "ingestion_id", "left")
        .select(
            "ingestion_id",
            "source_updated_at",
            "ingested_at",
            F.coalesce("project_count", zero).alias("project_count"),
            F.coalesce("planned_investment_count", zero).alias("planned_investment_count"),
            "planned_investment_amount",
            F.coalesce("location_count", zero).alias("location_count"),
            F.coalesce("municipality_count", zero).alias("municipality_count"),
            F.coalesce("execution_project_count", zero).alias("execution_project_count"),
        )
    )


def status_distribution_current(spine: DataFrame, current: DataFrame) -> DataFrame:
    return of_current(spine, current).groupBy("source_status").agg(F.count(F.lit(1)).alias("project_count"))


def project_location_current(
    spine: DataFrame,
    locations: DataFrame,
    pins: DataFrame,
    market: DataFrame,
    current: DataFrame,
) -> DataFrame:
    """Geometry rows and pin rows of current projects stacked, each repeating the project total.

    The repeated ``planned_investment_amount`` is context only; summing it
    over this relation double counts.
    """
    key = ["ingestion_id", "project_id"]
    projects = of_current(spine, current).select(*key)
    geo = of_current(locations, current).select(
        "ingestion_id",
        "project_id",
        F.lit("geometry").alias("row_type"),
        "geometry_id",
        "municipality_name",
        "ibge_code",
        "uf",
        F.lit(None).cast("string").alias("pin_name"),
        F.lit(None).cast("decimal(38,6)").alias("latitude"),
        F.lit(None).cast("decimal(38,6)").alias("longitude"),
    )
    pin = (
        of_current(pins, current)
        .join(shuffled(projects), key, "left_semi")
        .select(
            "ingestion_id",
            "project_id",
            F.lit("pin").alias("row_type"),
            F.lit(None).cast("bigint").alias("geometry_id"),
            F.lit(None).cast("string").alias("municipality_name"),
            F.lit(None).cast("bigint").alias("ibge_code"),
            F.lit(None).cast("string").alias("uf"),
            "pin_name",
            "latitude",
            "longitude",
        )
    )
    amounts = market.select("ingestion_id", "project_id", "planned_investment_amount")
    return geo.unionByName(pin).join(shuffled(amounts), key, "left").select(
        "project_id",
        "row_type",
        "geometry_id",
        "municipality_name",
        "ibge_code",
        "uf",
        "pin_name",
        "latitude",
        "longitude",
        "planned_investment_amount",
        "ingestion_id",
    )


def project_investment_current(investments: DataFrame, current: DataFrame) -> DataFrame:
    return of_current(investments, current).select(
        "project_id", "funding_source_name", "planned_investment_amount", "record_count", "ingestion_id"
    )


_EVENT_GROUP = ["project_id", "event_date", "source_status", "justification", "treatment_indicator", "treatment_phase"]

# Ascending binary order of the ids with null ids last.
_IDS_NULLS_LAST = (
    "(l, r) -> CASE WHEN l.id IS NULL AND r.id IS NULL THEN 0 WHEN l.id IS NULL THEN 1 "
    "WHEN r.id IS NULL THEN -1 WHEN l.id < r.id THEN -1 WHEN l.id > r.id THEN 1 ELSE 0 END"
)


def project_status_history_current(events: DataFrame, current: DataFrame) -> DataFrame:
    """Status events of the current load grouped into semantic events, every source id kept.

    ``collect_list`` drops nulls, so ids are wrapped in a struct (a struct
    with a null field is not null) and unwrapped after sorting.
    """
    grouped = (
        of_current(events, current)
        .groupBy(*_EVENT_GROUP, "ingestion_id")
        .agg(
            F.count(F.lit(1)).alias("source_event_count"),
            F.collect_list(F.struct(F.col("event_source_id").alias("id"))).alias("_ids"),
        )
    )
    return grouped.select(
        "project_id",
        hash_key(
            sentinel(F.col("project_id")),
            F.coalesce(F.date_format("event_date", "yyyy-MM-dd"), F.lit(MISSING)),
            *[sentinel(F.col(c)) for c in _EVENT_GROUP[2:]],
        ).alias("semantic_key"),
        *_EVENT_GROUP[1:],
        "source_event_count",
        F.expr(f"transform(array_sort(_ids, {_IDS_NULLS_LAST}), x -> x.id)").alias("source_event_ids"),
        "ingestion_id",
    )


_MEASURES = ("committed", "to_settle", "settled", "paid")


def project_commitment_totals_current(commitments: DataFrame, current: DataFrame) -> DataFrame:
    """Separate sums of the four commitment measures per current project.

    Partial (map-side) aggregation keeps a project that owns a large share of
    all commitments from landing as one hot group in the shuffle.
    """
    return (
        of_current(commitments, current)
        .groupBy("project_id", "ingestion_id")
        .agg(*[F.sum(m).alias(m) for m in _MEASURES], F.count(F.lit(1)).alias("commitment_count"))
        .select("project_id", *_MEASURES, "commitment_count", "ingestion_id")
    )


def project_coverage_current(
    spine: DataFrame,
    contracts: DataFrame,
    commitments: DataFrame,
    executions: DataFrame,
    events: DataFrame,
    history: DataFrame,
    studies: DataFrame,
    current: DataFrame,
) -> DataFrame:
    """Per current project and detail section: source and shown record counts and availability.

    Instead of a cross join with a section list, every project row is
    exploded over the literal section array (a narrow operation).
    """
    key = ["ingestion_id", "project_id"]

    def counts(df: DataFrame, section: str, source: Column, display: Column) -> DataFrame:
        return (
            of_current(df, current)
            .groupBy(*key)
            .agg(source.alias("source_record_count"), display.alias("display_record_count"))
            .withColumn("section_name", F.lit(section))
        )

    rows = F.count(F.lit(1))
    per_section = (
        counts(contracts, "contract", rows, rows)
        .unionByName(counts(commitments, "commitment", rows, rows))
        .unionByName(counts(executions, "physical_execution", F.sum("source_record_count"), rows))
        .unionByName(
            counts(events, "status_history", rows, F.lit(0).cast("bigint")).drop("display_record_count")
            .join(
                shuffled(history.groupBy("ingestion_id", "project_id").agg(rows.alias("display_record_count"))),
                key,
                "full_outer",
            )
            .select(
                *key,
                F.coalesce("source_record_count", F.lit(0).cast("bigint")).alias("source_record_count"),
                F.coalesce("display_record_count", F.lit(0).cast("bigint")).alias("display_record_count"),
                F.lit("status_history").alias("section_name"),
            )
        )
        .unionByName(counts(studies, "feasibility_study", rows, rows))
    )
    projects = of_current(spine, current).select(
        *key,
        "feasibility_study_indicator",
        F.explode(F.array(*[F.lit(s) for s in COVERAGE_SECTIONS])).alias("section_name"),
    )
    zero = F.lit(0).cast("bigint")
    joined = projects.join(shuffled(per_section), [*key, "section_name"], "left")
    display = F.coalesce("display_record_count", zero)
    return joined.select(
        "project_id",
        "section_name",
        F.coalesce(F.col("source_record_count").cast("bigint"), zero).alias("source_record_count"),
        display.alias("display_record_count"),
        (display > 0).alias("has_data"),
        F.when(display > 0, "available").otherwise("not_informed_by_source").alias("coverage_status"),
        "feasibility_study_indicator",
        "ingestion_id",
    )


def project_participant_current(participants: DataFrame, spine: DataFrame, current: DataFrame) -> DataFrame:
    key = ["ingestion_id", "project_id"]
    projects = of_current(spine, current).select(*key)
    return (
        of_current(participants, current)
        .join(shuffled(projects), key, "left_semi")
        .select(
            "project_id",
            "role",
            "organization_key",
            "organization_name",
            "organization_cnpj",
            "source_count",
            "ingestion_id",
        )
    )


def current_rows(df: DataFrame, current: DataFrame) -> DataFrame:
    """Generic current view: a Gold table restricted to the current load."""
    return of_current(df, current)


def rows_with_attributes(facts: DataFrame, raw: DataFrame, attributes, current: DataFrame) -> DataFrame:
    """Fact rows of the current load with further attributes of the record behind each.

    ``attributes`` reads them from the landed rows; only those of the current load are parsed.
    """
    return of_current(facts, current).join(
        shuffled(attributes(of_current(raw, current))), ["ingestion_id", "source_record_hash"], "left"
    )


def project_carryover_totals_current(commitments: DataFrame) -> DataFrame:
    """Sum per project of each measure carried over from earlier budget years; null when no value is known."""
    measures = ("carried_over", "carried_to_settle", "carried_settled", "carried_paid")
    return commitments.groupBy("project_id").agg(*[F.sum(m).cast("decimal(38,6)").alias(m) for m in measures])


def supplier_contracts_current(contracts: DataFrame, current: DataFrame) -> DataFrame:
    """Contracts, projects and contracted value per supplier; contracts without any supplier are left out.

    A contract listed under two projects adds its value for each.
    """
    named = of_current(contracts, current).filter("supplier_name is not null or supplier_cnpj is not null")
    return named.groupBy("supplier_key").agg(
        F.max("supplier_name").alias("supplier_name"),
        F.max("supplier_cnpj").alias("supplier_cnpj"),
        F.countDistinct("contract_source_id").alias("contract_count"),
        F.countDistinct("project_id").alias("project_count"),
        F.sum("global_value").cast("decimal(38,6)").alias("contracted_value"),
    )


def project_detail_current(spine: DataFrame, projects: DataFrame, investments: DataFrame, current: DataFrame) -> DataFrame:
    """Wide header of each current project (all typed source attributes) with its investment total."""
    key = ["ingestion_id", "project_id"]
    header = of_current(spine, current).select(*key, "project_snapshot_key", "organization_key", "source_updated_at", "ingested_at")
    attrs = of_current(projects, current).drop("source_fetched_at")
    totals = project_investment_totals(of_current(investments, current))
    return header.join(attrs, key).join(totals, key, "left")


def bridge_rows_current(bridge: DataFrame, dimension: DataFrame | None, on: str | None, current: DataFrame) -> DataFrame:
    """Rows of a bridge for the current load, with the dimension's columns when given."""
    rows = of_current(bridge, current)
    if dimension is not None and on is not None:
        rows = rows.join(dimension, on, "left")
    return rows
