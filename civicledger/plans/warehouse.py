"""The warehouse as one lazily composed set of DataFrames.

:class:`Warehouse` wires every layer (Silver, Gold, current views) from one
set of landed tables.  Each relation is built once per instance and shared,
so a query touching several relations plans one scan per raw table and
Catalyst can reuse common sub-plans.  Nothing here runs a Spark action;
:mod:`civicledger.plans.build` writes the tables.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.functions import normalize_text
from civicledger.operators import comparison, gold, history, items, organizations, profiling, staging
from civicledger.operators import current as cur
from civicledger.operators.skew import shuffled
from civicledger.sources import RAW_TABLES, RawInputs


class Warehouse:
    """All modelled relations over the landed tables of ``raw``."""

    def __init__(self, raw: RawInputs):
        self.raw = raw

    @classmethod
    def open(cls, spark: SparkSession, raw_dir: str) -> "Warehouse":
        return cls(RawInputs(spark, raw_dir))

    def with_tables(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """Use the given DataFrames (e.g. written tables) for these relations.

        Relations built later on this instance read from them instead of
        recomputing them from the raw records.
        """
        for name, df in tables.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(f"unknown warehouse relation {name!r}")
            self.__dict__[name] = df
        return self

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # Landing audits ---------------------------------------------------------
    @cached_property
    def ingestion_run(self) -> DataFrame:
        return self.raw["ingestion_run"]

    @cached_property
    def ingestion_resource(self) -> DataFrame:
        return self.raw["ingestion_resource"]

    # Silver -----------------------------------------------------------------
    @cached_property
    def project_records(self) -> DataFrame:
        return staging.project_records(self.raw["raw_project"])

    @cached_property
    def stg_project(self) -> DataFrame:
        return staging.stg_project(self.project_records)

    @cached_property
    def stg_geometry(self) -> DataFrame:
        return staging.stg_geometry(self.raw["raw_geometry"])

    @cached_property
    def stg_contract(self) -> DataFrame:
        return staging.stg_contract(self.raw["raw_contract"])

    @cached_property
    def stg_commitment(self) -> DataFrame:
        return staging.stg_commitment(self.raw["raw_commitment"])

    @cached_property
    def stg_physical_execution(self) -> DataFrame:
        return staging.stg_physical_execution(self.raw["raw_physical_execution"])

    @cached_property
    def stg_status_history(self) -> DataFrame:
        return staging.stg_status_history(self.raw["raw_status_history"])

    @cached_property
    def stg_feasibility_study(self) -> DataFrame:
        return staging.stg_feasibility_study(self.raw["raw_feasibility_study"])

    @cached_property
    def project_investment_items(self) -> DataFrame:
        return items.project_investment_items(self.project_records)

    @cached_property
    def project_axis_items(self) -> DataFrame:
        return items.project_axis_items(self.project_records)

    @cached_property
    def project_pins(self) -> DataFrame:
        return items.project_pins(self.project_records)

    @cached_property
    def project_participants(self) -> DataFrame:
        return items.project_participants(self.project_records, self.stg_project)

    @cached_property
    def project_context_items(self) -> DataFrame:
        return items.project_context_items(self.project_records)

    @cached_property
    def project_ppa_elements(self) -> DataFrame:
        return items.project_ppa_elements(self.project_records)

    # Gold -------------------------------------------------------------------
    @cached_property
    def fct_project_snapshot(self) -> DataFrame:
        return gold.fct_project_snapshot(self.stg_project, self.ingestion_run)

    @cached_property
    def fct_planned_investment(self) -> DataFrame:
        return gold.fct_planned_investment(self.project_investment_items, self.fct_project_snapshot)

    @cached_property
    def fct_contract(self) -> DataFrame:
        return gold.fct_contract(self.stg_contract, self.fct_project_snapshot)

    @cached_property
    def fct_commitment(self) -> DataFrame:
        return gold.fct_commitment(self.stg_commitment, self.fct_project_snapshot)

    @cached_property
    def fct_physical_execution(self) -> DataFrame:
        return gold.fct_physical_execution(self.stg_physical_execution, self.fct_project_snapshot)

    @cached_property
    def fct_status_event(self) -> DataFrame:
        return gold.fct_status_event(self.stg_status_history, self.fct_project_snapshot)

    @cached_property
    def fct_feasibility_study(self) -> DataFrame:
        return gold.fct_feasibility_study(self.stg_feasibility_study, self.fct_project_snapshot)

    @cached_property
    def project_locations(self) -> DataFrame:
        return gold.project_locations(self.stg_geometry, self.fct_project_snapshot)

    @cached_property
    def dim_organization(self) -> DataFrame:
        return gold.dim_organization(self.fct_project_snapshot, self.project_participants)

    @cached_property
    def dim_axis_type(self) -> DataFrame:
        return gold.dim_axis_type(self.project_axis_items, self.fct_project_snapshot)

    @cached_property
    def bridge_project_axis_type(self) -> DataFrame:
        return gold.bridge_project_axis_type(self.project_axis_items, self.fct_project_snapshot)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return gold.dim_supplier(self.fct_contract)

    @cached_property
    def dim_ppa(self) -> DataFrame:
        return gold.dim_ppa(self.project_ppa_elements, self.fct_project_snapshot)

    @cached_property
    def dim_intervention(self) -> DataFrame:
        return gold.dim_intervention(staging.project_interventions(self.project_records), self.fct_project_snapshot)

    @cached_property
    def dim_funding_source(self) -> DataFrame:
        return gold.dim_funding_source(self.fct_planned_investment)

    @cached_property
    def dim_location(self) -> DataFrame:
        return gold.dim_location(self.project_locations)

    @cached_property
    def dim_pin(self) -> DataFrame:
        return gold.dim_pin(self.project_pins, self.fct_project_snapshot)

    @cached_property
    def dim_restriction_area(self) -> DataFrame:
        return gold.dim_restriction_area(self.project_context_items, self.fct_project_snapshot)

    @cached_property
    def bridge_project_pin(self) -> DataFrame:
        return gold.bridge_project_pin(self.project_pins, self.fct_project_snapshot)

    @cached_property
    def bridge_project_participant(self) -> DataFrame:
        return gold.bridge_project_participant(self.project_participants, self.fct_project_snapshot)

    @cached_property
    def bridge_project_ppa(self) -> DataFrame:
        return gold.bridge_project_ppa(self.project_ppa_elements, self.fct_project_snapshot)

    @cached_property
    def bridge_project_restriction_area(self) -> DataFrame:
        return gold.bridge_project_restriction_area(self.project_context_items, self.fct_project_snapshot)

    @cached_property
    def bridge_project_photo_indicator(self) -> DataFrame:
        return gold.bridge_project_photo_indicator(self.project_context_items, self.fct_project_snapshot)

    # Current snapshot -------------------------------------------------------
    @cached_property
    def current_ingestion(self) -> DataFrame:
        return cur.current_ingestion(self.ingestion_run, self.ingestion_resource)

    @cached_property
    def previous_ingestion(self) -> DataFrame:
        return cur.previous_ingestion(self.ingestion_run, self.ingestion_resource)

    @cached_property
    def project_history(self) -> DataFrame:
        loads = history.ordered_loads(self.ingestion_run, self.ingestion_resource, "projeto-investimento")
        return history.project_history(self.fct_project_snapshot, self.fct_planned_investment, loads)

    @cached_property
    def snapshot_changes(self) -> DataFrame:
        return history.snapshot_changes(
            self.fct_project_snapshot, self.fct_planned_investment, self.previous_ingestion, self.current_ingestion
        )

    @cached_property
    def resource_changes(self) -> DataFrame:
        """Changes of each cleaned table, whose rows are identified by what the table keeps one row per."""

        def or_hash(name: str) -> list[Column]:
            return [F.col(name), F.when(F.col(name).isNull(), F.col("source_record_hash")).alias("instead")]

        def by_source_text(rows: DataFrame, raw: str, id_member: str) -> DataFrame:
            identity = staging.source_identity(self.raw[raw], id_member)
            return rows.join(shuffled(identity), ["ingestion_id", "source_record_hash"])

        study = [F.col("project_id"), F.col("study_type"), normalize_text(F.col("study_specification")).alias("specification")]
        source_texts = [F.col("project_text"), F.col("id_text")]
        tables = {
            "stg_project": ("projeto-investimento", self.stg_project, or_hash("project_id")),
            "stg_geometry": ("geometria", self.stg_geometry, or_hash("geometry_id")),
            "stg_contract": ("contrato", self.stg_contract, [F.col("project_id"), *or_hash("contract_source_id")]),
            "stg_commitment": ("empenho", self.stg_commitment, [F.col(name) for name in staging.COMMITMENT_KEY]),
            "stg_physical_execution": (
                "execucao-fisica",
                by_source_text(self.stg_physical_execution, "raw_physical_execution", "id_execucao_fisica"),
                source_texts,
            ),
            "stg_status_history": (
                "historico-situacao-cancelada-paralisada",
                by_source_text(self.stg_status_history, "raw_status_history", "id_historico_situacao_investimento"),
                source_texts,
            ),
            "stg_feasibility_study": ("estudo-viabilidade", self.stg_feasibility_study, study),
        }
        return history.resource_changes(tables, self.ingestion_run, self.ingestion_resource)

    @cached_property
    def financial_comparison(self) -> DataFrame:
        return comparison.financial_comparison(
            self.market_overview_current,
            self.contract_current,
            self.project_commitment_totals_current,
            self.project_location_current,
        )

    @cached_property
    def national_comparison(self) -> DataFrame:
        tables = (self.stg_project, self.project_investment_items, self.stg_geometry, self.stg_contract, self.stg_commitment)
        return comparison.national_comparison(*[cur.of_current(rows, self.current_ingestion) for rows in tables])

    @cached_property
    def organization_profile_current(self) -> DataFrame:
        return organizations.organization_profile(
            self.project_participant_current, self.contract_current, self.market_overview_current
        )

    @cached_property
    def unreadable_values(self) -> DataFrame:
        cleaned_from = {
            "raw_project": ("stg_project", "project_investment_items", "project_axis_items", "project_pins"),
            "raw_geometry": ("stg_geometry",),
            "raw_contract": ("stg_contract",),
            "raw_commitment": ("stg_commitment",),
            "raw_physical_execution": ("stg_physical_execution",),
            "raw_status_history": ("stg_status_history",),
        }
        found = [
            profiling.unreadable_values({name: getattr(self, name) for name in names}, self.raw[raw])
            for raw, names in cleaned_from.items()
        ]
        return reduce(DataFrame.unionByName, found)

    @cached_property
    def source_profile(self) -> DataFrame:
        return profiling.source_profile({name: self.raw[name] for name in RAW_TABLES})

    @cached_property
    def current_projects(self) -> DataFrame:
        return cur.of_current(self.fct_project_snapshot, self.current_ingestion)

    @cached_property
    def market_overview_current(self) -> DataFrame:
        return cur.market_overview_current(
            self.fct_project_snapshot,
            self.fct_planned_investment,
            self.project_axis_items,
            self.project_locations,
            self.current_ingestion,
        )

    @cached_property
    def snapshot_metadata_current(self) -> DataFrame:
        return cur.snapshot_metadata_current(
            self.fct_project_snapshot, self.fct_planned_investment, self.project_locations, self.current_ingestion
        )

    @cached_property
    def status_distribution_current(self) -> DataFrame:
        return cur.status_distribution_current(self.fct_project_snapshot, self.current_ingestion)

    @cached_property
    def project_location_current(self) -> DataFrame:
        return cur.project_location_current(
            self.fct_project_snapshot,
            self.project_locations,
            self.project_pins,
            self.market_overview_current,
            self.current_ingestion,
        )

    @cached_property
    def project_investment_current(self) -> DataFrame:
        return cur.project_investment_current(self.fct_planned_investment, self.current_ingestion)

    @cached_property
    def project_status_history_current(self) -> DataFrame:
        return cur.project_status_history_current(self.fct_status_event, self.current_ingestion)

    @cached_property
    def project_commitment_totals_current(self) -> DataFrame:
        return cur.project_commitment_totals_current(self.fct_commitment, self.current_ingestion)

    @cached_property
    def project_coverage_current(self) -> DataFrame:
        return cur.project_coverage_current(
            self.fct_project_snapshot,
            self.fct_contract,
            self.fct_commitment,
            self.fct_physical_execution,
            self.fct_status_event,
            self.project_status_history_current,
            self.fct_feasibility_study,
            self.current_ingestion,
        )

    @cached_property
    def project_participant_current(self) -> DataFrame:
        return cur.project_participant_current(
            self.project_participants, self.fct_project_snapshot, self.current_ingestion
        )

    @cached_property
    def project_detail_current(self) -> DataFrame:
        return cur.project_detail_current(
            self.fct_project_snapshot, self.stg_project, self.fct_planned_investment, self.current_ingestion
        )

    @cached_property
    def project_axis_type_current(self) -> DataFrame:
        return cur.bridge_rows_current(
            self.bridge_project_axis_type, self.dim_axis_type, "axis_type_key", self.current_ingestion
        )

    @cached_property
    def project_ppa_current(self) -> DataFrame:
        return cur.bridge_rows_current(self.bridge_project_ppa, self.dim_ppa, "ppa_key", self.current_ingestion)

    @cached_property
    def project_restriction_area_current(self) -> DataFrame:
        return cur.bridge_rows_current(
            self.bridge_project_restriction_area, self.dim_restriction_area, "restriction_area_key", self.current_ingestion
        )

    @cached_property
    def project_photo_indicator_current(self) -> DataFrame:
        return cur.bridge_rows_current(self.bridge_project_photo_indicator, None, None, self.current_ingestion)

    @cached_property
    def project_contract_current(self) -> DataFrame:
        return cur.rows_with_attributes(
            self.fct_contract, self.raw["raw_contract"], staging.contract_attributes, self.current_ingestion
        )

    @cached_property
    def project_commitment_current(self) -> DataFrame:
        return cur.rows_with_attributes(
            self.fct_commitment, self.raw["raw_commitment"], staging.commitment_attributes, self.current_ingestion
        )

    @cached_property
    def project_carryover_totals_current(self) -> DataFrame:
        return cur.project_carryover_totals_current(self.project_commitment_current)

    @cached_property
    def supplier_contracts_current(self) -> DataFrame:
        return cur.supplier_contracts_current(self.fct_contract, self.current_ingestion)

    @cached_property
    def project_attributes_current(self) -> DataFrame:
        records = gold.in_scope_items(cur.of_current(self.project_records, self.current_ingestion), self.fct_project_snapshot)
        return staging.project_attributes(records)

    @cached_property
    def project_execution_current(self) -> DataFrame:
        return cur.rows_with_attributes(
            self.fct_physical_execution,
            self.raw["raw_physical_execution"],
            staging.execution_attributes,
            self.current_ingestion,
        )

    @cached_property
    def contract_current(self) -> DataFrame:
        return cur.current_rows(self.fct_contract, self.current_ingestion)

    @cached_property
    def commitment_current(self) -> DataFrame:
        return cur.current_rows(self.fct_commitment, self.current_ingestion)

    @cached_property
    def execution_current(self) -> DataFrame:
        return cur.current_rows(self.fct_physical_execution, self.current_ingestion)

    @cached_property
    def feasibility_study_current(self) -> DataFrame:
        return cur.current_rows(self.fct_feasibility_study, self.current_ingestion)
