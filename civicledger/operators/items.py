"""Silver layer: nested collections of a project exploded into child rows.

All explosions start from the kept project records (one per load and
project, see :func:`civicledger.operators.staging.project_records`).  A
member that is not a JSON array yields no rows: ``try_variant_get`` to
``array<variant>`` is null for it and ``posexplode`` of null is empty.
Positions are 1-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger.functions import (
    clean_text,
    guard_decimal,
    guard_int,
    json_array,
    json_decimal_text,
    json_integer_text,
    json_text,
    organization_key,
)

_RECORD = ("ingestion_id", "source_record_hash", "project_id")


def _explode(records: DataFrame, member: str) -> DataFrame:
    return records.select(
        *_RECORD,
        F.posexplode(json_array(F.col("v"), member)).alias("_pos", "e"),
    ).withColumn("position", (F.col("_pos") + 1).cast("int"))


def _e(member: str) -> Column:
    return clean_text(json_text(F.col("e"), member))


def _e_int(member: str) -> Column:
    return clean_text(json_integer_text(F.col("e"), member))


def project_investment_items(records: DataFrame) -> DataFrame:
    """One row per planned-investment item: funding source and exact amount."""
    return _explode(records, "investimentos_previstos").select(
        *_RECORD,
        "position",
        _e("desc_nome_fonte_recurso").alias("funding_source_name"),
        guard_decimal(F.trim(json_decimal_text(F.col("e"), "vl_investimento_previsto"))).alias("amount"),
    )


def project_axis_items(records: DataFrame) -> DataFrame:
    """One row per axis / type / subtype classification item."""
    return _explode(records, "eixos_tipos").select(
        *_RECORD,
        "position",
        guard_int(_e_int("id_eixo")).alias("axis_id"),
        _e("eixo").alias("axis_name"),
        guard_int(_e_int("id_tipo")).alias("type_id"),
        _e("tipo").alias("type_name"),
        guard_int(_e_int("id_subtipo")).alias("subtype_id"),
        _e("subtipo").alias("subtype_name"),
    )


def _coordinate(member: str) -> Column:
    return guard_decimal(F.replace(_e(member), F.lit(","), F.lit(".")))


def project_pins(records: DataFrame) -> DataFrame:
    """One row per reference pin; a decimal comma is accepted, no range check."""
    return _explode(records, "pins").select(
        *_RECORD,
        "position",
        _e("pin").alias("pin_name"),
        _coordinate("latitude").alias("latitude"),
        _coordinate("longitude").alias("longitude"),
    )


# Member names that may carry a participant's name / tax id, in priority order.
_PARTICIPANT_NAME_MEMBERS = ("nome", "name", "organizacao_repassador", "organizacao_tomador", "organizacao_executor")
_PARTICIPANT_CNPJ_MEMBERS = ("cnpj", "cnpj_repassador", "cnpj_tomador", "cnpj_executor")
# Participant role -> project member holding the array of that role.
_PARTICIPANT_ARRAYS = {"transferor": "repassadores", "recipient": "tomadores", "executor": "executores"}


def project_participants(records: DataFrame, projects: DataFrame) -> DataFrame:
    """Responsible, transferor, recipient and executor organisations, deduplicated per key.

    ``projects`` is the typed ``stg_project`` frame: the responsible
    organisation comes from its already cleaned owner columns.  Within one
    record and role, rows sharing an organisation key merge into the one with
    the smallest name; ``source_count`` tells how many merged.
    """
    responsible = projects.select(
        *_RECORD,
        F.lit("responsible").alias("role"),
        F.col("organization_name"),
        F.col("organization_cnpj"),
    )
    arrays = [
        _explode(records, member).select(
            *_RECORD,
            F.lit(role).alias("role"),
            F.coalesce(*[_e(m) for m in _PARTICIPANT_NAME_MEMBERS]).alias("organization_name"),
            F.coalesce(*[_e(m) for m in _PARTICIPANT_CNPJ_MEMBERS]).alias("organization_cnpj"),
        )
        for role, member in _PARTICIPANT_ARRAYS.items()
    ]
    rows = responsible
    for a in arrays:
        rows = rows.unionByName(a)
    rows = rows.filter(F.col("organization_name").isNotNull() | F.col("organization_cnpj").isNotNull()).withColumn(
        "organization_key", organization_key(F.col("organization_cnpj"), F.col("organization_name"))
    )
    part = ["ingestion_id", "source_record_hash", "role", "organization_key"]
    w = Window.partitionBy(*part)
    ordered = w.orderBy(F.col("organization_name").asc_nulls_last(), F.col("organization_cnpj").asc_nulls_last())
    return (
        rows.withColumn("source_count", F.count(F.lit(1)).over(w))
        .withColumn("_rank", F.row_number().over(ordered))
        .filter("_rank = 1")
        .select(
            *_RECORD,
            "role",
            "organization_key",
            "organization_name",
            "organization_cnpj",
            F.col("source_count").cast("bigint").alias("source_count"),
        )
    )


# Collection tag -> (project member, element member holding the shown value).
CONTEXT_COLLECTIONS = {
    "ppa": ("ppas", "descricao"),
    "restriction_area": ("areas_restricao", "area_restricao"),
    "photo_indicator": ("fotos", "ind_foto"),
}


def project_context_items(records: DataFrame) -> DataFrame:
    """Programme, restriction-area and photo-flag items, tagged and numbered per collection."""
    parts = [
        _explode(records, member).select(
            *_RECORD,
            F.lit(tag).alias("collection"),
            "position",
            _e(value_member).alias("value"),
            F.to_json(F.col("e")).alias("item"),
        )
        for tag, (member, value_member) in CONTEXT_COLLECTIONS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def project_ppa_elements(records: DataFrame) -> DataFrame:
    """Raw programme elements with their untrimmed type and description texts."""
    return _explode(records, "ppas").select(
        *_RECORD,
        "position",
        json_text(F.col("e"), "tipo").alias("ppa_type_raw"),
        json_text(F.col("e"), "descricao").alias("ppa_description_raw"),
    )
