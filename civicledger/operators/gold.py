"""Gold layer: the project snapshot spine, facts, dimensions and bridges.

The spine ``fct_project_snapshot`` applies the scope once (state CE,
nature Obra, species Construção, succeeded load); every child fact inherits
the scope through an inner join on ``(ingestion_id, project_id)``, which
Catalyst turns into a runtime filter on the child scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.functions import MISSING, clean_text, hash_key, organization_key, sentinel
from civicledger.operators.skew import salted_join, shuffled

# Scope of the published warehouse (compared exactly: case and Unicode form matter).
SCOPE_UF = "CE"
SCOPE_NATURE = "Obra"
SCOPE_SPECIES = "Construção"

SNAPSHOT_KEY = ["ingestion_id", "project_id"]


def stg_ingestion_run(runs: DataFrame) -> DataFrame:
    """Run audit with the finish time named as the publication time."""
    return runs.select(
        "ingestion_id",
        "status",
        "source_updated_at",
        F.col("finished_at").alias("ingested_at"),
        "started_at",
    )


def in_scope(projects: DataFrame) -> DataFrame:
    return projects.filter(
        F.col("project_id").isNotNull()
        & (F.col("uf_principal") == F.lit(SCOPE_UF))
        & (F.col("nature_intervention") == F.lit(SCOPE_NATURE))
        & (F.col("species_intervention") == F.lit(SCOPE_SPECIES))
    )


def fct_project_snapshot(projects: DataFrame, runs: DataFrame) -> DataFrame:
    """In-scope projects of every succeeded load, with run dates and keys.

    The run table has one row per load attempt; Spark broadcasts it by its
    measured size (it is tiny next to the project table) or shuffles otherwise.
    """
    succeeded = stg_ingestion_run(runs).filter(F.col("status") == "succeeded").select(
        "ingestion_id", "source_updated_at", "ingested_at"
    )
    return in_scope(projects).join(succeeded, "ingestion_id").select(
        hash_key(F.col("ingestion_id"), F.col("project_id")).alias("project_snapshot_key"),
        "ingestion_id",
        "project_id",
        "project_name",
        "source_status",
        organization_key(F.col("organization_cnpj"), F.col("organization_name")).alias("organization_key"),
        "organization_name",
        "organization_cnpj",
        "registration_date",
        "registration_year",
        "feasibility_study_indicator",
        "source_updated_at",
        "ingested_at",
    )


def _snapshot_cols(spine: DataFrame, *extra: str) -> DataFrame:
    return spine.select(*SNAPSHOT_KEY, "project_snapshot_key", *extra)


def _salted_to_spine(children: DataFrame, spine: DataFrame) -> DataFrame:
    """Child records of in-scope snapshots with the snapshot's key and run dates.

    Any project may own a large share of a child resource, so the join is
    salted on each child row's hash (``operators/skew.py``).
    """
    return salted_join(
        children, _snapshot_cols(spine, "source_updated_at", "ingested_at"), SNAPSHOT_KEY, "source_record_hash"
    )


def fct_planned_investment(items: DataFrame, spine: DataFrame) -> DataFrame:
    """Exact planned investment per snapshot and funding source (null source is its own group)."""
    return (
        items.join(shuffled(spine.select(*SNAPSHOT_KEY)), SNAPSHOT_KEY, "left_semi")
        .groupBy("ingestion_id", "project_id", "funding_source_name")
        .agg(
            F.sum("amount").alias("planned_investment_amount"),
            F.count(F.lit(1)).alias("record_count"),
        )
    )


def fct_contract(contracts: DataFrame, spine: DataFrame) -> DataFrame:
    return _salted_to_spine(contracts, spine).select(
        "ingestion_id",
        "project_id",
        "source_record_hash",
        "contract_source_id",
        organization_key(F.col("supplier_cnpj"), F.col("supplier_name")).alias("supplier_key"),
        "supplier_name",
        "supplier_cnpj",
        "contract_number",
        "contract_status",
        "validity_start_date",
        "validity_end_date",
        "global_value",
        "accumulated_value",
        "used_value",
        "included_value",
        "project_snapshot_key",
        "source_updated_at",
        "ingested_at",
    )


def fct_commitment(commitments: DataFrame, spine: DataFrame) -> DataFrame:
    """Commitments of in-scope snapshots.

    One statewide project can own a large share of all commitments, so the
    join to the spine is salted on the record hash (see ``operators/skew.py``).
    """
    return _salted_to_spine(commitments, spine).select(
        "ingestion_id",
        "project_id",
        "source_record_hash",
        "commitment_number",
        "source_system",
        "source_base",
        "issuing_ug",
        "minuta",
        "emission_text",
        "emission_date",
        "creditor_name",
        "committed",
        "to_settle",
        "settled",
        "paid",
        "project_snapshot_key",
        "source_updated_at",
        "ingested_at",
    )


def fct_physical_execution(executions: DataFrame, spine: DataFrame) -> DataFrame:
    return _salted_to_spine(executions, spine).select(
        "ingestion_id",
        "project_id",
        "source_record_hash",
        "execution_id",
        "percentage",
        "registration_at",
        "update_date",
        "indicators",
        "source_record_count",
        "project_snapshot_key",
        "source_updated_at",
        "ingested_at",
    )


def fct_status_event(events: DataFrame, spine: DataFrame) -> DataFrame:
    return _salted_to_spine(events, spine).select(
        "ingestion_id",
        "project_id",
        "source_record_hash",
        "event_source_id",
        "event_date",
        "source_status",
        "justification",
        "treatment_indicator",
        "treatment_phase",
        "project_snapshot_key",
        "source_updated_at",
        "ingested_at",
    )


def fct_feasibility_study(studies: DataFrame, spine: DataFrame) -> DataFrame:
    return _salted_to_spine(studies, spine).select(
        "ingestion_id",
        "project_id",
        "source_record_hash",
        "study_type",
        "study_specification",
        "project_snapshot_key",
        "source_updated_at",
        "ingested_at",
    )


def project_locations(geometries: DataFrame, spine: DataFrame) -> DataFrame:
    """Geometries of in-scope snapshots (bridge project ↔ location)."""
    return _salted_to_spine(geometries, spine).select(
        "ingestion_id",
        "project_id",
        "project_snapshot_key",
        "source_record_hash",
        "geometry_id",
        "municipality_name",
        "ibge_code",
        "uf",
        "geometry_origin",
    )


def in_scope_items(items: DataFrame, spine: DataFrame) -> DataFrame:
    """Child items whose record belongs to an in-scope project snapshot."""
    return items.join(shuffled(spine.select(*SNAPSHOT_KEY)), SNAPSHOT_KEY, "left_semi")


def dim_organization(spine: DataFrame, participants: DataFrame) -> DataFrame:
    """One row per organisation key over owners and all participants of every load.

    Participants are taken from every kept project record, in or out of
    scope; the representative name and id are the greatest in binary order.
    """
    cols = ["organization_key", "organization_name", "organization_cnpj"]
    return (
        spine.select(*cols)
        .unionByName(participants.select(*cols))
        .groupBy("organization_key")
        .agg(
            F.max("organization_name").alias("organization_name"),
            F.max("organization_cnpj").alias("organization_cnpj"),
        )
    )


_AXIS_COLS = ["axis_id", "axis_name", "type_id", "type_name", "subtype_id", "subtype_name"]


def axis_type_key():
    return hash_key(*[sentinel(F.col(c)) for c in _AXIS_COLS])


def dim_axis_type(axis_items: DataFrame, spine: DataFrame) -> DataFrame:
    """Distinct classifications used by in-scope projects; null components are a value in the key."""
    return (
        in_scope_items(axis_items, spine)
        .select(*_AXIS_COLS)
        .distinct()
        .select(axis_type_key().alias("axis_type_key"), *_AXIS_COLS)
    )


def bridge_project_axis_type(axis_items: DataFrame, spine: DataFrame) -> DataFrame:
    return (
        in_scope_items(axis_items, spine)
        .select(*SNAPSHOT_KEY, "position", axis_type_key().alias("axis_type_key"))
        .join(shuffled(_snapshot_cols(spine)), SNAPSHOT_KEY)
    )


def dim_supplier(contracts: DataFrame) -> DataFrame:
    """Distinct suppliers of in-scope contracts having a name or an id (``contracts`` = fct_contract)."""
    return (
        contracts.filter(F.col("supplier_name").isNotNull() | F.col("supplier_cnpj").isNotNull())
        .select("supplier_key", "supplier_name", "supplier_cnpj")
        .distinct()
    )


def dim_ppa(ppa_elements: DataFrame, spine: DataFrame) -> DataFrame:
    """Distinct programme entries: the key hashes the untrimmed texts, the columns show them trimmed."""
    return (
        in_scope_items(ppa_elements, spine)
        .select(
            hash_key(sentinel(F.col("ppa_type_raw")), sentinel(F.col("ppa_description_raw"))).alias("ppa_key"),
            clean_text(F.col("ppa_type_raw")).alias("ppa_type"),
            clean_text(F.col("ppa_description_raw")).alias("ppa_description"),
        )
        .distinct()
    )


def dim_intervention(interventions: DataFrame, spine: DataFrame) -> DataFrame:
    """Natures and species of in-scope projects; names with several source codes give several rows with one key."""
    names = ("nature_intervention", "species_intervention")
    return (
        in_scope_items(interventions, spine)
        .select(
            hash_key(*[sentinel(F.col(c)) for c in names]).alias("intervention_key"),
            "nature_intervention_id",
            "nature_intervention",
            "species_intervention_id",
            "species_intervention",
        )
        .distinct()
    )


def dim_funding_source(investments: DataFrame) -> DataFrame:
    """Funding sources of planned investments; a missing source is one of them."""
    source = F.col("funding_source_name")
    return investments.select(F.md5(sentinel(source)).alias("funding_source_key"), source).distinct()


def _bridge(items: DataFrame, spine: DataFrame, *cols) -> DataFrame:
    return items.join(shuffled(_snapshot_cols(spine)), SNAPSHOT_KEY).select(*SNAPSHOT_KEY, "project_snapshot_key", *cols)


def dim_location(locations: DataFrame) -> DataFrame:
    """Places of in-scope geometries (``locations`` = project_locations), each load with its own keys."""
    geometry = F.coalesce(F.col("geometry_id").cast("string"), F.col("source_record_hash"))
    return locations.select(
        hash_key(F.col("ingestion_id"), geometry).alias("location_key"),
        "ingestion_id",
        "geometry_id",
        "municipality_name",
        "ibge_code",
        "uf",
        "geometry_origin",
    )


def dim_pin(pins: DataFrame, spine: DataFrame) -> DataFrame:
    """Reference pins of in-scope project snapshots; pins with equal values stay apart by their position."""
    return bridge_project_pin(pins, spine).select(
        hash_key(F.col("project_snapshot_key"), F.col("position").cast("string")).alias("pin_key"),
        "ingestion_id",
        "pin_name",
        "latitude",
        "longitude",
    )


def bridge_project_pin(pins: DataFrame, spine: DataFrame) -> DataFrame:
    return _bridge(pins, spine, "position", "pin_name", "latitude", "longitude")


def bridge_project_participant(participants: DataFrame, spine: DataFrame) -> DataFrame:
    """Participants of in-scope project snapshots, per role and organisation key."""
    return _bridge(participants, spine, "role", "organization_key", "organization_name", "organization_cnpj", "source_count")


def restriction_area_key():
    return F.md5(F.coalesce(F.col("value"), F.lit(MISSING)))


def dim_restriction_area(context_items: DataFrame, spine: DataFrame) -> DataFrame:
    """Distinct restriction areas of in-scope projects; the key hashes the trimmed text."""
    return (
        in_scope_items(context_items.filter(F.col("collection") == "restriction_area"), spine)
        .select(restriction_area_key().alias("restriction_area_key"), F.col("value").alias("restriction_area"))
        .distinct()
    )


def bridge_project_ppa(ppa_elements: DataFrame, spine: DataFrame) -> DataFrame:
    return _bridge(
        ppa_elements.select(
            *SNAPSHOT_KEY,
            "position",
            hash_key(sentinel(F.col("ppa_type_raw")), sentinel(F.col("ppa_description_raw"))).alias("ppa_key"),
        ),
        spine,
        "position",
        "ppa_key",
    )


def bridge_project_restriction_area(context_items: DataFrame, spine: DataFrame) -> DataFrame:
    return _bridge(
        context_items.filter(F.col("collection") == "restriction_area").select(
            *SNAPSHOT_KEY, "position", restriction_area_key().alias("restriction_area_key")
        ),
        spine,
        "position",
        "restriction_area_key",
    )


def bridge_project_photo_indicator(context_items: DataFrame, spine: DataFrame) -> DataFrame:
    return _bridge(
        context_items.filter(F.col("collection") == "photo_indicator").select(
            *SNAPSHOT_KEY, "position", F.col("value").alias("photo_indicator")
        ),
        spine,
        "position",
        "photo_indicator",
    )
