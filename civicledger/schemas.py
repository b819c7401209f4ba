"""Declared column names and types of the written warehouse tables.

Tables are written with ``DataFrame.to(schema)``, which reorders columns,
casts where the cast is safe and fails when a declared column is missing,
so a change in a plan cannot silently change a published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

DEC = "DECIMAL(38,6)"

TABLE_DDL: dict[str, str] = {
    "stg_project": (
        "ingestion_id STRING, project_id STRING, project_name STRING, source_status STRING, uf_principal STRING, "
        "nature_intervention STRING, species_intervention STRING, organization_name STRING, organization_cnpj STRING, "
        "registration_date DATE, registration_year INT, expected_start_date DATE, expected_end_date DATE, "
        "actual_start_date DATE, actual_end_date DATE, benefited_population INT, jobs_created_count INT, "
        "feasibility_study_indicator STRING, source_record_hash STRING, source_fetched_at TIMESTAMP"
    ),
    "stg_geometry": (
        "ingestion_id STRING, geometry_id BIGINT, project_id STRING, uf STRING, municipality_name STRING, "
        "ibge_code BIGINT, geometry_origin STRING, source_record_hash STRING"
    ),
    "stg_contract": (
        "ingestion_id STRING, project_id STRING, contract_source_id STRING, contract_number STRING, supplier_name STRING, "
        "supplier_cnpj STRING, contract_status STRING, validity_start_date DATE, validity_end_date DATE, "
        f"global_value {DEC}, accumulated_value {DEC}, used_value {DEC}, included_value {DEC}, source_record_hash STRING"
    ),
    "stg_commitment": (
        "ingestion_id STRING, project_id STRING, source_system STRING, source_base STRING, issuing_ug STRING, "
        "commitment_number STRING, minuta STRING, emission_text STRING, emission_date DATE, creditor_name STRING, "
        f"committed {DEC}, to_settle {DEC}, settled {DEC}, paid {DEC}, source_record_hash STRING"
    ),
    "stg_physical_execution": (
        f"ingestion_id STRING, project_id STRING, execution_id STRING, percentage {DEC}, registration_at TIMESTAMP_NTZ, "
        "update_date DATE, indicators STRING, source_record_count BIGINT, source_record_hash STRING"
    ),
    "stg_status_history": (
        "ingestion_id STRING, project_id STRING, event_source_id STRING, event_date DATE, source_status STRING, "
        "justification STRING, treatment_indicator STRING, treatment_phase STRING, source_record_hash STRING"
    ),
    "stg_feasibility_study": (
        "ingestion_id STRING, project_id STRING, study_type STRING, study_specification STRING, source_record_hash STRING"
    ),
    "fct_project_snapshot": (
        "project_snapshot_key STRING, ingestion_id STRING, project_id STRING, project_name STRING, source_status STRING, "
        "organization_key STRING, organization_name STRING, organization_cnpj STRING, registration_date DATE, "
        "registration_year INT, feasibility_study_indicator STRING, source_updated_at TIMESTAMP, ingested_at TIMESTAMP"
    ),
    "fct_planned_investment": (
        f"ingestion_id STRING, project_id STRING, funding_source_name STRING, planned_investment_amount {DEC}, "
        "record_count BIGINT"
    ),
    "fct_contract": (
        "ingestion_id STRING, project_id STRING, source_record_hash STRING, contract_source_id STRING, "
        "supplier_key STRING, supplier_name STRING, supplier_cnpj STRING, contract_number STRING, "
        "contract_status STRING, validity_start_date DATE, validity_end_date DATE, "
        f"global_value {DEC}, accumulated_value {DEC}, used_value {DEC}, included_value {DEC}, "
        "project_snapshot_key STRING, source_updated_at TIMESTAMP, ingested_at TIMESTAMP"
    ),
    "fct_commitment": (
        "ingestion_id STRING, project_id STRING, source_record_hash STRING, commitment_number STRING, "
        "source_system STRING, source_base STRING, issuing_ug STRING, minuta STRING, emission_text STRING, "
        f"emission_date DATE, creditor_name STRING, committed {DEC}, to_settle {DEC}, settled {DEC}, paid {DEC}, "
        "project_snapshot_key STRING, source_updated_at TIMESTAMP, ingested_at TIMESTAMP"
    ),
    "fct_physical_execution": (
        "ingestion_id STRING, project_id STRING, source_record_hash STRING, execution_id STRING, "
        f"percentage {DEC}, registration_at TIMESTAMP_NTZ, update_date DATE, indicators STRING, "
        "source_record_count BIGINT, project_snapshot_key STRING, source_updated_at TIMESTAMP, ingested_at TIMESTAMP"
    ),
    "fct_status_event": (
        "ingestion_id STRING, project_id STRING, source_record_hash STRING, event_source_id STRING, event_date DATE, "
        "source_status STRING, justification STRING, treatment_indicator STRING, treatment_phase STRING, "
        "project_snapshot_key STRING, source_updated_at TIMESTAMP, ingested_at TIMESTAMP"
    ),
    "fct_feasibility_study": (
        "ingestion_id STRING, project_id STRING, source_record_hash STRING, study_type STRING, "
        "study_specification STRING, project_snapshot_key STRING, source_updated_at TIMESTAMP, ingested_at TIMESTAMP"
    ),
}

# Tables written by the build, in dependency order; all are partitioned by load.
BUILD_TABLES = tuple(TABLE_DDL)


def schema_of(table: str) -> T.StructType:
    return T.StructType.fromDDL(TABLE_DDL[table])


def enforce(df: DataFrame, table: str) -> DataFrame:
    """Conform ``df`` to the declared schema of ``table`` (fails on a missing column)."""
    return df.to(schema_of(table))
