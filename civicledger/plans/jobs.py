"""Published queries: each takes ``(spark, raw_dir)`` and returns a DataFrame.

``raw_dir`` is the folder holding the landed tables as ``<name>.parquet``.
The functions only declare plans; the caller triggers execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.operators import audit, landing, quality, questions, results
from civicledger.operators import dashboard as dash
from civicledger.operators import metrics
from civicledger.operators.dashboard import DashboardFilters
from civicledger.plans.shared import landed_loads, shared_build, shared_landing, shared_warehouse
from civicledger.plans.warehouse import Warehouse
from civicledger.sources import RAW_TABLES, RawInputs


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The session's warehouse over ``raw_dir``: Silver and Gold written once, then read."""
    return shared_warehouse(spark, raw_dir)


# Silver ---------------------------------------------------------------------
def stg_project(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed project rows, one per project and load (latest record wins), every load kept."""
    return _wh(spark, raw_dir).stg_project


def stg_geometry(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed geometry rows, one per geometry id and load, with municipality, state and IBGE code."""
    return _wh(spark, raw_dir).stg_geometry


def stg_contract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed contract rows, one per project, contract id and load, with validity dates and four amounts."""
    return _wh(spark, raw_dir).stg_contract


def stg_commitment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Budget commitments deduplicated per load on their seven-part natural key (they have no source id)."""
    return _wh(spark, raw_dir).stg_commitment


def stg_physical_execution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Execution reports deduplicated per execution id and load, with how many records each stands for."""
    return _wh(spark, raw_dir).stg_physical_execution


def stg_status_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cancelled/paused status events deduplicated per source event id and load."""
    return _wh(spark, raw_dir).stg_status_history


def stg_feasibility_study(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feasibility studies deduplicated per project, type and normalised specification within a load."""
    return _wh(spark, raw_dir).stg_feasibility_study


def project_investment_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per planned-investment item of each kept project record."""
    return _wh(spark, raw_dir).project_investment_items


def project_axis_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per axis/type/subtype classification item of each kept project record."""
    return _wh(spark, raw_dir).project_axis_items


def project_pins(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per reference pin of each kept project record, coordinates accepting a decimal comma."""
    return _wh(spark, raw_dir).project_pins


def project_participants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Responsible, transferor, recipient and executor organisations per record, merged per organisation key."""
    return _wh(spark, raw_dir).project_participants


def project_context_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Programme, restriction-area and photo-flag items per record, numbered per collection."""
    return _wh(spark, raw_dir).project_context_items


# Gold -----------------------------------------------------------------------
def fct_project_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """In-scope projects (CE, Obra, Construção) of every succeeded load: the spine of the Gold layer."""
    return _wh(spark, raw_dir).fct_project_snapshot


def fct_planned_investment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact planned investment per in-scope snapshot and funding source."""
    return _wh(spark, raw_dir).fct_planned_investment


def fct_contract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contracts of in-scope snapshots with a supplier key."""
    return _wh(spark, raw_dir).fct_contract.select(
        "ingestion_id",
        "project_id",
        "source_record_hash",
        "contract_source_id",
        "supplier_key",
        "supplier_name",
        "supplier_cnpj",
        "global_value",
        "project_snapshot_key",
        "ingested_at",
    )


def fct_commitment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Commitments of in-scope snapshots with their four separate measures."""
    return _wh(spark, raw_dir).fct_commitment.select(
        "ingestion_id",
        "project_id",
        "source_record_hash",
        "commitment_number",
        "committed",
        "to_settle",
        "settled",
        "paid",
        "project_snapshot_key",
        "ingested_at",
    )


def fct_physical_execution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Execution reports of in-scope snapshots with percentage and duplicate count."""
    return _wh(spark, raw_dir).fct_physical_execution.select(
        "ingestion_id",
        "project_id",
        "source_record_hash",
        "execution_id",
        "percentage",
        "source_record_count",
        "project_snapshot_key",
        "ingested_at",
    )


def fct_status_event(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Status events of in-scope snapshots."""
    return _wh(spark, raw_dir).fct_status_event


def fct_feasibility_study(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feasibility studies of in-scope snapshots."""
    return _wh(spark, raw_dir).fct_feasibility_study.drop("source_updated_at")


def dim_organization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per organisation key over owners and participants of all loads."""
    return _wh(spark, raw_dir).dim_organization


def dim_axis_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct classifications used by in-scope projects, keyed with nulls as a value."""
    return _wh(spark, raw_dir).dim_axis_type


def dim_supplier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct suppliers of in-scope contracts having a name or tax id."""
    return _wh(spark, raw_dir).dim_supplier


def dim_ppa(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct programme entries of in-scope projects, keyed on the untrimmed texts."""
    return _wh(spark, raw_dir).dim_ppa


def project_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Geometries of in-scope snapshots (project ↔ location bridge)."""
    return _wh(spark, raw_dir).project_locations.drop("geometry_origin")


# Current snapshot -----------------------------------------------------------
def current_ingestion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published load: newest succeeded load whose eight resources all succeeded."""
    return Warehouse(_raw(spark, raw_dir)).current_ingestion


def market_overview_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per current project with its investment total, classifications and municipalities."""
    return _wh(spark, raw_dir).market_overview_current


def snapshot_metadata_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-row summary of the current load: counts and investment total."""
    return _wh(spark, raw_dir).snapshot_metadata_current


def status_distribution_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current projects per source status."""
    return _wh(spark, raw_dir).status_distribution_current


def project_location_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Geometry and pin rows of current projects, each repeating the project's investment total."""
    return _wh(spark, raw_dir).project_location_current.drop("ingestion_id")


def project_investment_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Planned investment by funding source of current projects."""
    return _wh(spark, raw_dir).project_investment_current.drop("ingestion_id")


def project_status_history_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current status events grouped into semantic events with every source id kept."""
    return _wh(spark, raw_dir).project_status_history_current.drop("ingestion_id")


def project_commitment_totals_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per current project, the four commitment sums and the commitment count."""
    return _wh(spark, raw_dir).project_commitment_totals_current.drop("ingestion_id")


def project_coverage_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per current project and detail section: source and shown record counts and availability."""
    return _wh(spark, raw_dir).project_coverage_current.drop("ingestion_id")


def project_participant_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Participating organisations of current projects by role."""
    return _wh(spark, raw_dir).project_participant_current.drop("ingestion_id")


# Dashboard ------------------------------------------------------------------
def filter_projects(spark: SparkSession, raw_dir: str, filters: DashboardFilters | None = None) -> DataFrame:
    """Current projects passing the dashboard's combined filters."""
    w = _wh(spark, raw_dir)
    return dash.filter_projects(w.market_overview_current, w.project_location_current, w.current_ingestion, filters)


def filtered_kpis(spark: SparkSession, raw_dir: str, filters: DashboardFilters | None = None) -> DataFrame:
    """Headline figures of the filtered project set."""
    w = _wh(spark, raw_dir)
    return dash.filtered_kpis(w.market_overview_current, w.project_location_current, w.current_ingestion, filters)


def filtered_status_counts(spark: SparkSession, raw_dir: str, filters: DashboardFilters | None = None) -> DataFrame:
    """Status distribution of the filtered project set, ranked."""
    w = _wh(spark, raw_dir)
    return dash.filtered_status_counts(
        w.market_overview_current, w.project_location_current, w.current_ingestion, filters
    )


def investment_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Planned-investment band of every current project."""
    return dash.investment_bands(_wh(spark, raw_dir).market_overview_current)


def registration_period_projects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current projects per registration period relative to the snapshot date."""
    w = _wh(spark, raw_dir)
    return dash.registration_period_projects(w.market_overview_current, w.current_ingestion)


def partial_data_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per current project: no location, missing coordinates, missing investment."""
    w = _wh(spark, raw_dir)
    return dash.partial_data_flags(w.market_overview_current, w.project_location_current)


def map_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Location rows of current projects with both coordinates."""
    return dash.map_points(_wh(spark, raw_dir).project_location_current)


def filter_options(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Option lists of the dashboard filters, missing label last, case-insensitive order."""
    w = _wh(spark, raw_dir)
    return dash.filter_options(w.market_overview_current, w.project_location_current)


def project_location_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One readable location label per current project."""
    w = _wh(spark, raw_dir)
    return dash.project_location_label(w.market_overview_current, w.project_location_current)


def project_coverage_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per current project, how many detail sections have data."""
    return dash.project_coverage_label(_wh(spark, raw_dir).project_coverage_current)


def study_divergence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declared feasibility-study flag against study records that arrived."""
    w = _wh(spark, raw_dir)
    return dash.study_divergence(w.current_projects, w.feasibility_study_current)


def unique_project_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Project id of each name carried by exactly one current project row."""
    return dash.unique_project_lookup(_wh(spark, raw_dir).market_overview_current)


def status_history_head(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First ten semantic status events per current project, newest first."""
    return dash.status_history_head(_wh(spark, raw_dir).project_status_history_current)


def funding_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each funding source's share of its project's planned investment."""
    w = _wh(spark, raw_dir)
    return dash.funding_share(w.project_investment_current, w.market_overview_current)


# Fan-out-safe metrics --------------------------------------------------------
def projects_by_municipality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct current projects per municipality."""
    return metrics.projects_by_municipality(_wh(spark, raw_dir).project_location_current)


def projects_by_organization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct current projects per responsible organisation."""
    return metrics.projects_by_organization(_wh(spark, raw_dir).market_overview_current)


def investment_by_organization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Planned investment per responsible organisation, each project once."""
    return metrics.investment_by_organization(_wh(spark, raw_dir).market_overview_current)


def projects_by_registration_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct current projects per registration year."""
    return metrics.projects_by_registration_year(_wh(spark, raw_dir).market_overview_current)


def active_over_80_by_municipality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per municipality, in-execution projects with a report above 80 %."""
    w = _wh(spark, raw_dir)
    return metrics.active_over_80_by_municipality(
        w.market_overview_current, w.project_location_current, w.execution_current
    )


def top_project_by_municipality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per municipality, the located project with the largest planned investment."""
    w = _wh(spark, raw_dir)
    return metrics.top_project_by_municipality(w.market_overview_current, w.project_location_current)


def extreme_contracts_by_municipality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per municipality, the cheapest and the dearest contract of located projects."""
    w = _wh(spark, raw_dir)
    return metrics.extreme_contracts_by_municipality(
        w.market_overview_current, w.project_location_current, w.contract_current
    )


def max_contract_by_organization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Largest contract per responsible organisation (organisations without contracts kept)."""
    w = _wh(spark, raw_dir)
    return metrics.max_contract_by_organization(w.market_overview_current, w.contract_current)


def contract_and_commitment_per_project(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Largest contract and total committed per project, each aggregated separately."""
    w = _wh(spark, raw_dir)
    return metrics.contract_and_commitment_per_project(w.contract_current, w.commitment_current)


def child_counts_by_organization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct contracts and participants per responsible organisation."""
    w = _wh(spark, raw_dir)
    return metrics.child_counts_by_organization(
        w.market_overview_current, w.contract_current, w.project_participant_current
    )


def contract_count_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct contracts of the current load."""
    return metrics.contract_count(_wh(spark, raw_dir).contract_current)


def investment_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current projects ranked by planned investment."""
    return metrics.investment_ranking(_wh(spark, raw_dir).market_overview_current)


def positive_investment_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count and total of current projects with a positive planned investment."""
    return metrics.positive_investment_totals(_wh(spark, raw_dir).market_overview_current)


# Landing and load audits -----------------------------------------------------
def _raw(spark: SparkSession, raw_dir: str) -> RawInputs:
    """The landed tables alone, for queries that need no modelled relation."""
    return RawInputs(spark, raw_dir)


def _raw_tables(raw: RawInputs) -> dict[str, DataFrame]:
    return {name: raw[name] for name in RAW_TABLES}


def landing_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Records landed from the fetched envelopes: every page is validated, and lands or is quarantined once."""
    return landed_loads(spark, raw_dir).all_records()


def finish_running_loads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcome of each resource of the loads that were running, and of the load, after their pages have landed."""
    return landed_loads(spark, raw_dir).outcomes()


def inbox_stream_landing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The same records landed incrementally by a restartable stream."""
    return shared_landing(spark, raw_dir).records()


def resource_progress_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pages and items landed per run and resource against the announced totals."""
    return shared_landing(spark, raw_dir).progress(_raw(spark, raw_dir)["ingestion_resource"])


def audit_page_envelope(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fetched envelopes that break a page rule, once per broken rule."""
    return landing.audit_page_envelope(_raw(spark, raw_dir)["page_inbox"])


def audit_repeated_page(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pages of a resource load delivered more than once."""
    return audit.audit_repeated_page(_raw(spark, raw_dir)["page_inbox"])


def audit_totals_changed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Resource loads whose pages disagree on the announced totals."""
    raw = _raw(spark, raw_dir)
    return audit.audit_totals_changed(raw["ingestion_page"], raw["page_inbox"])


def audit_failed_resource_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Received pages and items of failed resource loads recomputed from the page audit."""
    raw = _raw(spark, raw_dir)
    return audit.audit_failed_resource_counts(raw["ingestion_resource"], raw["ingestion_page"])


def audit_resource_reconcile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pages and records landed per paged resource load against announced totals."""
    raw = _raw(spark, raw_dir)
    return audit.audit_resource_reconcile(raw["ingestion_resource"], raw["ingestion_page"], _raw_tables(raw))


def audit_run_publishable(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether each load may be published: every expected resource succeeded."""
    raw = _raw(spark, raw_dir)
    return audit.audit_run_publishable(raw["ingestion_run"], raw["ingestion_resource"])


def skip_known_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each load, the earlier succeeded load of the same source version and scope."""
    return audit.skip_known_snapshot(_raw(spark, raw_dir)["ingestion_run"])


def source_update_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The source's own update time per load, parsed and compared with the run's record."""
    raw = _raw(spark, raw_dir)
    return audit.source_update_check(raw["raw_source_update"], raw["ingestion_run"])


def record_hash_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed records whose stored hash is not the SHA-256 of their payload."""
    return audit.record_hash_check(_raw_tables(_raw(spark, raw_dir)))


def scope_hash_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each load's scope hash recomputed from its canonical scope text."""
    return audit.scope_hash_check(_raw(spark, raw_dir)["ingestion_run"])


def run_status_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load records that break the accepted-state and finish-time rules."""
    return audit.run_status_rules(_raw(spark, raw_dir)["ingestion_run"])


# Whole transform job ----------------------------------------------------------
def warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build, check and publish the warehouse; rows per (table, load) of every written Silver and Gold table."""
    return shared_build(spark, raw_dir).row_counts


# Comparisons between loads and of money --------------------------------------
def project_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Periods of each project with unchanged status, responsible organisation and planned investment, over all loads."""
    return _wh(spark, raw_dir).project_history


def snapshot_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Projects added, removed or changed since the complete load before the published one."""
    return _wh(spark, raw_dir).snapshot_changes


def resource_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Records that each load added, changed, removed or left as they were, for every resource."""
    return _wh(spark, raw_dir).resource_changes


def organization_profile_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each organisation once across all its roles in current works, whether named by tax id or by name alone."""
    return _wh(spark, raw_dir).organization_profile_current


def source_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Paths and types of values in all landed records per load, so that changes of the source's fields show."""
    return Warehouse.open(spark, raw_dir).source_profile


def unreadable_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Amounts, dates, numbers and coordinates that the source filled in but typing turned into null."""
    return _wh(spark, raw_dir).unreadable_values


def financial_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Planned, contracted, committed, settled and paid money by organisation, status, year and municipality."""
    return _wh(spark, raw_dir).financial_comparison


def national_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Works and money of the whole country by state, nature and species of intervention, with totals on each level."""
    return _wh(spark, raw_dir).national_comparison


# Data quality -----------------------------------------------------------------
def dq_current_is_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Disagreement between the published load and the latest succeeded load."""
    w = Warehouse(_raw(spark, raw_dir))
    return quality.dq_current_is_latest(w.ingestion_run, w.current_ingestion)


def dq_view_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Grain violations in three current views."""
    w = _wh(spark, raw_dir)
    return quality.dq_view_grain(w.market_overview_current, w.project_investment_current, w.project_location_current)


def dq_scope(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Modelled snapshots violating the scope values."""
    w = _wh(spark, raw_dir)
    return quality.dq_scope(w.fct_project_snapshot, w.stg_project)


def dq_snapshot_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Child rows whose parent snapshot is missing from the same load."""
    w = _wh(spark, raw_dir)
    return quality.dq_snapshot_relationships(
        w.fct_project_snapshot, w.fct_planned_investment, w.project_locations, w.fct_contract, w.fct_commitment
    )


def dq_coordinates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current location rows with out-of-range coordinates."""
    return quality.dq_coordinates(_wh(spark, raw_dir).project_location_current)


def dq_participant_identity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Participant rows with neither a name nor an id."""
    return quality.dq_participant_identity(_wh(spark, raw_dir).project_participants)


def dq_published_has_source_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Succeeded or skipped loads without a source update time."""
    return quality.dq_published_has_source_date(_raw(spark, raw_dir)["ingestion_run"])


def dq_silver_gold_reconcile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per load, in-scope counts and investment totals of Silver against Gold."""
    w = _wh(spark, raw_dir)
    return quality.dq_silver_gold_reconcile(
        w.stg_project, w.project_investment_items, w.ingestion_run, w.fct_project_snapshot, w.fct_planned_investment
    )


def dq_metadata_reconcile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The snapshot summary against counts recomputed from the facts."""
    w = _wh(spark, raw_dir)
    return quality.dq_metadata_reconcile(
        w.snapshot_metadata_current, w.fct_project_snapshot, w.fct_planned_investment, w.project_locations, w.current_ingestion
    )


def dq_staging_keeps_snapshots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Project ids seen in a load's raw records that did not survive deduplication."""
    w = _wh(spark, raw_dir)
    return quality.dq_staging_keeps_snapshots(w.raw["raw_project"], w.stg_project)


def dq_integrity_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seventeen integrity checks over the modelled tables."""
    return quality.dq_integrity_suite(_wh(spark, raw_dir))


def dq_views_use_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Published current views holding rows of another load."""
    return quality.dq_views_use_current(_wh(spark, raw_dir))


def dq_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Duplicated or null declared keys of the modelled tables."""
    return quality.dq_unique_keys(_wh(spark, raw_dir))


# Question log -----------------------------------------------------------------
def question_classify(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Triage of the question log into greeting, unsupported, out of domain or answerable."""
    return questions.question_classify(_raw(spark, raw_dir)["conversations"])


# Added queries -------------------------------------------------------------------
def audit_source_changed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads whose landed source-update readings disagree or do not parse."""
    return audit.audit_source_changed(_raw(spark, raw_dir)["raw_source_update"])


def run_status_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of loads per status and how many lack a finish time."""
    return audit.run_status_summary(_raw(spark, raw_dir)["ingestion_run"])


def project_detail_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wide header of each current project with its investment total."""
    return _wh(spark, raw_dir).project_detail_current.drop("ingestion_id")


def dim_restriction_area(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct restriction areas of in-scope projects."""
    return _wh(spark, raw_dir).dim_restriction_area


def project_axis_type_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Classification rows of current projects with their dimension columns."""
    return _wh(spark, raw_dir).project_axis_type_current


def project_ppa_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Programme rows of current projects with their dimension columns."""
    return _wh(spark, raw_dir).project_ppa_current


def project_restriction_area_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Restriction-area rows of current projects with their dimension columns."""
    return _wh(spark, raw_dir).project_restriction_area_current


def project_photo_indicator_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Photo-flag rows of current projects."""
    return _wh(spark, raw_dir).project_photo_indicator_current


def participants_by_role(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Organisations of each current project grouped by role."""
    return dash.participants_by_role(_wh(spark, raw_dir).project_participant_current)


def market_list_page(spark: SparkSession, raw_dir: str, start: int = 0) -> DataFrame:
    """A page of the public project list (name, then id) after its first ``start`` rows."""
    market = _wh(spark, raw_dir).market_overview_current
    return results.bounded_result(
        results.public_columns(market),
        [F.col("project_name").asc_nulls_last(), F.col("project_id").asc()],
        start=start,
    )


def dq_declared_domains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run and resource states outside their declared domains."""
    return quality.dq_declared_domains(_wh(spark, raw_dir))


def project_location_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Location rows of current projects labelled for display."""
    return dash.location_rows(_wh(spark, raw_dir).project_location_current)


def in_execution_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct current projects whose status is exactly in execution."""
    return metrics.in_execution_count(_wh(spark, raw_dir).market_overview_current)


def status_recount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct current projects per status, recounted from project rows."""
    return metrics.status_recount(_wh(spark, raw_dir).market_overview_current)


def unique_contract_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Project id of each contract id carried by exactly one current contract row."""
    return dash.unique_contract_lookup(_wh(spark, raw_dir).contract_current)


def dim_intervention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Natures and species of interventions of in-scope projects with their source codes."""
    return _wh(spark, raw_dir).dim_intervention


def dim_funding_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funding sources of planned investments, a missing one included."""
    return _wh(spark, raw_dir).dim_funding_source


def dim_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Places of in-scope projects of every load."""
    return _wh(spark, raw_dir).dim_location


def dim_pin(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reference pins of in-scope projects of every load."""
    return _wh(spark, raw_dir).dim_pin


def project_contract_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contracts of current projects with all their source attributes."""
    return _wh(spark, raw_dir).project_contract_current.select(
        "project_id",
        "source_record_hash",
        "contract_source_id",
        "contract_number",
        "supplier_name",
        "supplier_cnpj",
        "contract_status",
        "validity_start_date",
        "validity_end_date",
        "contract_object",
        "process_number",
        "modality",
        "organization_name",
        "category",
        "procurement_number",
        "transparency_link",
        "global_value",
        "accumulated_value",
        "used_value",
        "included_value",
        "ingestion_id",
    )


def project_commitment_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Commitments of current projects with eight separate money measures."""
    return _wh(spark, raw_dir).project_commitment_current.select(
        "project_id",
        "source_record_hash",
        "commitment_number",
        "emission_date",
        "issuing_ug",
        "source_system",
        "source_base",
        "expense_nature",
        "creditor_name",
        "commitment_description",
        "committed",
        "to_settle",
        "settled",
        "paid",
        "carried_over",
        "carried_to_settle",
        "carried_settled",
        "carried_paid",
        "ingestion_id",
    )


def project_execution_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Execution reports of current projects with instrument, form, dates and reasons."""
    return _wh(spark, raw_dir).project_execution_current.select(
        "project_id",
        "source_record_hash",
        "execution_id",
        "instrument",
        "execution_form",
        "percentage",
        "registration_at",
        "execution_start_date",
        "execution_end_date",
        "instrument_creation_date",
        "update_date",
        "indicators",
        "reasons",
        "source_record_count",
        "ingestion_id",
    )


def project_feasibility_study_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feasibility studies of current projects."""
    return _wh(spark, raw_dir).feasibility_study_current.select(
        "project_id",
        "source_record_hash",
        "study_type",
        "study_specification",
        "ingestion_id",
    )


def project_attributes_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Description, address, goal, notes and source codes of each current project."""
    return _wh(spark, raw_dir).project_attributes_current.drop("ingestion_id")


def project_carryover_totals_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Commitment measures carried over from earlier years, totalled per current project."""
    return _wh(spark, raw_dir).project_carryover_totals_current


def supplier_contracts_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of contracts and projects and the contracted value per supplier."""
    return _wh(spark, raw_dir).supplier_contracts_current
