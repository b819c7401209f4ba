"""Silver layer: typed projection and deduplication of landed records.

Every load re-reads the whole source, so one entity appears once per load;
deduplication always happens *within* a load (``ingestion_id`` is part of
every partition key) and never merges versions across loads.

Each payload is parsed once into a VARIANT (``try_parse_json``) and all
members are read from it with ``try_variant_get``; this keeps JSON numbers at
their exact decimal value (text extraction through a double would print
``25164016200.05`` as ``2.516401620005E10``).

Deduplication uses ``row_number() == 1`` over a window; Spark plans the
rank filter as a ``WindowGroupLimit`` that is applied before and after the
shuffle, so duplicates are dropped map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger.functions import (
    clean_text,
    guard_bigint,
    guard_date,
    guard_decimal,
    guard_int,
    guard_local_datetime,
    guard_unsigned_bigint,
    guard_year,
    json_decimal_text,
    json_integer_text,
    json_text,
    normalize_text,
)
from civicledger.operators.skew import shuffled

_RAW_COLUMNS = ("ingestion_id", "page_number", "record_index", "record_hash", "fetched_at")


def parse_payload(raw: DataFrame, **written: str) -> DataFrame:
    """Keep the landing columns needed downstream and parse ``payload`` once as ``v``.

    Each further argument names a column for the text of a member as the source wrote it.
    """
    parsed = raw.select(*_RAW_COLUMNS, "payload", F.try_parse_json("payload").alias("v"))
    texts = [_as_written(member).alias(name) for name, member in written.items()]
    return parsed.select(*_RAW_COLUMNS, "v", *texts)


def _as_written(member: str) -> Column:
    """Member text that keeps 7 and 7.0 apart, which are equal in ``v``; landed payloads have no blanks around values."""
    number = F.regexp_extract("payload", rf'[{{,]"{member}":(-?[0-9][0-9.eE+-]*)', 1)
    text = json_text(F.col("v"), member)
    return F.when(json_integer_text(F.col("v"), member).isNull() & text.isNotNull() & (number != ""), number).otherwise(text)


def keep_latest(df: DataFrame, partition: list[Column], order: list[Column]) -> DataFrame:
    """One row per partition: the first by ``order`` (a ``row_number() = 1`` filter)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def _latest_by_position() -> list[Column]:
    return [F.col("fetched_at").desc(), F.col("page_number").desc(), F.col("record_index").desc()]


def _latest_by_hash() -> list[Column]:
    return [F.col("fetched_at").desc(), F.col("record_hash").desc()]


def _t(member: str) -> Column:
    return clean_text(json_text(F.col("v"), member))


def _int_text(member: str) -> Column:
    """Trimmed member text for integer guards (numbers judged as written)."""
    return clean_text(json_integer_text(F.col("v"), member))


def _dec_text(member: str) -> Column:
    """Untrimmed member text for decimal guards (numbers judged as written)."""
    return json_decimal_text(F.col("v"), member)


def project_records(raw_project: DataFrame) -> DataFrame:
    """The kept project record of every (load, project), with its parsed payload.

    A record without project id is its own group (keyed by its hash).
    Columns: ingestion_id, project_id, source_record_hash, source_fetched_at, v.
    """
    parsed = parse_payload(raw_project).withColumn("project_id", _t("id_projeto_investimento"))
    kept = keep_latest(
        parsed,
        [F.col("ingestion_id"), F.coalesce(F.col("project_id"), F.col("record_hash"))],
        _latest_by_position(),
    )
    return kept.select(
        "ingestion_id",
        "project_id",
        F.col("record_hash").alias("source_record_hash"),
        F.col("fetched_at").alias("source_fetched_at"),
        "v",
    )


def stg_project(records: DataFrame) -> DataFrame:
    """Typed project rows, one per (load, project); ``records`` from :func:`project_records`."""
    return records.select(
        "ingestion_id",
        "project_id",
        _t("desc_nome").alias("project_name"),
        _t("situacao").alias("source_status"),
        _t("uf_principal").alias("uf_principal"),
        _t("natureza_intervencao").alias("nature_intervention"),
        _t("especie_intervencao").alias("species_intervention"),
        _t("organizacao_resp").alias("organization_name"),
        _t("cnpj_organizacao_resp").alias("organization_cnpj"),
        guard_date(_t("dt_cadastro")).alias("registration_date"),
        guard_year(_int_text("ano_cadastro")).alias("registration_year"),
        guard_date(_t("dt_inicial_prevista")).alias("expected_start_date"),
        guard_date(_t("dt_final_prevista")).alias("expected_end_date"),
        guard_date(_t("dt_inicial_efetiva")).alias("actual_start_date"),
        guard_date(_t("dt_final_efetiva")).alias("actual_end_date"),
        guard_int(_int_text("populacao_beneficiada")).alias("benefited_population"),
        guard_int(_int_text("qtd_empregos_gerados")).alias("jobs_created_count"),
        _t("possui_estudo_viabilidade").alias("feasibility_study_indicator"),
        "source_record_hash",
        "source_fetched_at",
    )


def project_interventions(records: DataFrame) -> DataFrame:
    """Nature and species of each project record with their source codes."""
    return records.select(
        "ingestion_id",
        "project_id",
        guard_int(_int_text("id_natureza_intervencao")).alias("nature_intervention_id"),
        _t("natureza_intervencao").alias("nature_intervention"),
        guard_int(_int_text("id_especie_intervencao")).alias("species_intervention_id"),
        _t("especie_intervencao").alias("species_intervention"),
    )


def project_attributes(records: DataFrame) -> DataFrame:
    """Descriptive texts and source codes of each project record."""
    texts = {
        "project_description": "desc_projeto",
        "structural_project_indicator": "projeto_estruturante",
        "postal_code": "nr_cep",
        "address_description": "desc_endereco",
        "social_function_description": "desc_funcao_social",
        "global_goal_description": "desc_meta_global",
        "benefited_population_description": "desc_populacao_beneficiada",
        "intervention_notes": "obs_pertinentes_intervencao",
        "source_system": "sistema_resp",
    }
    codes = {
        "nature_intervention_id": "id_natureza_intervencao",
        "species_intervention_id": "id_especie_intervencao",
        "bim_indicator": "ind_bim",
    }
    return records.select(
        "ingestion_id",
        "project_id",
        *[_t(member).alias(name) for name, member in texts.items()],
        *[guard_int(_int_text(member)).alias(name) for name, member in codes.items()],
    )


def record_attributes(raw: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    """Further source attributes, one row per (load, record hash); records of equal hash have equal values."""
    key = ["ingestion_id", "source_record_hash"]
    return (
        parse_payload(raw)
        .select("ingestion_id", F.col("record_hash").alias("source_record_hash"), *[c.alias(n) for n, c in attributes.items()])
        .dropDuplicates(key)
    )


def contract_attributes(raw_contract: DataFrame) -> DataFrame:
    """Descriptive texts of contracts that the fact table leaves out."""
    members = {
        "contract_object": "objeto_contrato",
        "process_number": "processo",
        "modality": "modalidade_contrato",
        "organization_name": "orgao_contrato",
        "category": "categoria_contrato",
        "procurement_number": "licitacao_numero",
        "transparency_link": "link_transparencia",
    }
    return record_attributes(raw_contract, {name: _t(member) for name, member in members.items()})


def commitment_attributes(raw_commitment: DataFrame) -> DataFrame:
    """Descriptions of commitments and their four measures carried over from earlier years."""
    measures = {
        "carried_over": "rpinscrito",
        "carried_to_settle": "rpaliquidar",
        "carried_settled": "rpaliquidado",
        "carried_paid": "rppago",
    }
    return record_attributes(
        raw_commitment,
        {"expense_nature": _t("natureza_despesa"), "commitment_description": _t("descricao_empenho")}
        | {name: guard_decimal(_dec_text(member)) for name, member in measures.items()},
    )


def execution_attributes(raw_execution: DataFrame) -> DataFrame:
    """Instrument, form, dates and reasons of execution reports."""
    v = F.col("v")
    return record_attributes(
        raw_execution,
        {
            "instrument": _t("tipo_instrumento"),
            "execution_form": _t("tipo_forma_execucao"),
            "execution_start_date": guard_date(json_text(v, "dt_inicial_execucao")),
            "execution_end_date": guard_date(json_text(v, "dt_final_execucao")),
            "instrument_creation_date": guard_date(json_text(v, "dt_criacao_instrumento")),
            "reasons": F.coalesce(F.to_json(F.try_variant_get(v, "$.motivos", "variant")), F.lit("[]")),
        },
    )


def stg_geometry(raw_geometry: DataFrame) -> DataFrame:
    """One row per (load, geometry id), with municipality, state and IBGE code."""
    parsed = parse_payload(raw_geometry).withColumn("geometry_id", guard_bigint(_int_text("id_geometria")))
    kept = keep_latest(
        parsed,
        [F.col("ingestion_id"), F.coalesce(F.col("geometry_id").cast("string"), F.col("record_hash"))],
        _latest_by_position(),
    )
    return kept.select(
        "ingestion_id",
        "geometry_id",
        _t("id_projeto_investimento").alias("project_id"),
        _t("sg_uf").alias("uf"),
        _t("no_municipio").alias("municipality_name"),
        guard_unsigned_bigint(_int_text("cod_ibge")).alias("ibge_code"),
        _t("origem_geometria").alias("geometry_origin"),
        F.col("record_hash").alias("source_record_hash"),
    )


def stg_contract(raw_contract: DataFrame) -> DataFrame:
    """One row per (load, project, contract id), with validity dates and four money measures."""
    parsed = parse_payload(raw_contract).select(
        "*",
        _t("id_projeto_investimento").alias("project_id"),
        _t("id_contrato").alias("contract_source_id"),
    )
    kept = keep_latest(
        parsed,
        [F.col("ingestion_id"), F.col("project_id"), F.coalesce(F.col("contract_source_id"), F.col("record_hash"))],
        _latest_by_position(),
    )
    v = F.col("v")
    return kept.select(
        "ingestion_id",
        "project_id",
        "contract_source_id",
        _t("numero_contrato").alias("contract_number"),
        _t("fornecedor_contrato").alias("supplier_name"),
        _t("cnpj_fornecedor_contrato").alias("supplier_cnpj"),
        _t("situacao_contrato").alias("contract_status"),
        guard_date(json_text(v, "vigencia_inicio_contrato")).alias("validity_start_date"),
        guard_date(json_text(v, "vigencia_fim_contrato")).alias("validity_end_date"),
        guard_decimal(_dec_text("valor_global_contrato")).alias("global_value"),
        guard_decimal(_dec_text("valor_acumulado_contrato")).alias("accumulated_value"),
        guard_decimal(_dec_text("valor_utilizado_pi_contrato")).alias("used_value"),
        guard_decimal(_dec_text("valor_incluido_contrato")).alias("included_value"),
        F.col("record_hash").alias("source_record_hash"),
    )


COMMITMENT_KEY = (
    "project_id",
    "source_system",
    "source_base",
    "issuing_ug",
    "commitment_number",
    "minuta",
    "emission_text",
)


def stg_commitment(raw_commitment: DataFrame) -> DataFrame:
    """Budget commitments have no source id: dedupe on the seven-part natural key per load.

    The key includes the commitment number, so a project owning a large share
    of all commitments does not make one hot window partition.
    """
    parsed = parse_payload(raw_commitment).select(
        "*",
        _t("id_projeto_investimento").alias("project_id"),
        _t("sistema_origem_empenho").alias("source_system"),
        _t("bd_origem_empenho").alias("source_base"),
        _t("ug_emitente").alias("issuing_ug"),
        _t("nr_empenho").alias("commitment_number"),
        _t("id_minuta").alias("minuta"),
        _t("data_emissao").alias("emission_text"),
    )
    kept = keep_latest(parsed, [F.col("ingestion_id"), *[F.col(c) for c in COMMITMENT_KEY]], _latest_by_hash())
    v = F.col("v")
    return kept.select(
        "ingestion_id",
        *COMMITMENT_KEY,
        guard_date(F.col("emission_text")).alias("emission_date"),
        _t("credor").alias("creditor_name"),
        guard_decimal(_dec_text("valor_empenho")).alias("committed"),
        guard_decimal(_dec_text("aliquidar")).alias("to_settle"),
        guard_decimal(_dec_text("liquidado")).alias("settled"),
        guard_decimal(_dec_text("pago")).alias("paid"),
        F.col("record_hash").alias("source_record_hash"),
    )


def stg_physical_execution(raw_execution: DataFrame) -> DataFrame:
    """One row per (load, raw project text, raw execution id); counts the records it stands for.

    The count is a grouped aggregation joined back to the kept rows (both one
    row per key), not a window over the group: with partial aggregation and
    the partial rank filter before the shuffle, a report repeated many times
    never gathers its copies in one task.
    """
    v = F.col("v")
    parsed = parse_payload(raw_execution, _k_project="id_projeto_investimento", _k_execution="id_execucao_fisica")
    parsed = parsed.withColumn("_k_execution", F.coalesce("_k_execution", "record_hash"))
    key = ["ingestion_id", "_k_project", "_k_execution"]
    counts = parsed.groupBy(*key).agg(F.count(F.lit(1)).alias("source_record_count"))
    counts = counts.select(*[F.col(k).alias(f"_c{k}") for k in key], "source_record_count")
    kept = keep_latest(parsed, [F.col(k) for k in key], _latest_by_hash()).join(
        shuffled(counts), [F.col(k).eqNullSafe(F.col(f"_c{k}")) for k in key]
    )
    return kept.select(
        "ingestion_id",
        _t("id_projeto_investimento").alias("project_id"),
        _t("id_execucao_fisica").alias("execution_id"),
        guard_decimal(_dec_text("percentual_execucao_fisica")).alias("percentage"),
        guard_local_datetime(json_text(v, "dt_cadastro_execucao")).alias("registration_at"),
        guard_date(_t("dt_atualizacao_execucao")).alias("update_date"),
        F.coalesce(F.to_json(F.try_variant_get(v, "$.indicativos", "variant")), F.lit("[]")).alias("indicators"),
        F.col("source_record_count").cast("bigint").alias("source_record_count"),
        F.col("record_hash").alias("source_record_hash"),
    )


def source_identity(raw: DataFrame, id_member: str) -> DataFrame:
    """``ingestion_id, source_record_hash`` of every landed record with the untrimmed texts that identify it."""
    return (
        parse_payload(raw, project_text="id_projeto_investimento", id_text=id_member)
        .select(
            "ingestion_id",
            F.col("record_hash").alias("source_record_hash"),
            "project_text",
            F.coalesce("id_text", "record_hash").alias("id_text"),
        )
        .distinct()
    )


def stg_status_history(raw_status: DataFrame) -> DataFrame:
    """One row per (load, raw project text, raw event id); equal content under other ids stays apart."""
    parsed = parse_payload(raw_status, project_text="id_projeto_investimento", id_text="id_historico_situacao_investimento")
    v = F.col("v")
    kept = keep_latest(
        parsed,
        [F.col("ingestion_id"), F.col("project_text"), F.coalesce("id_text", "record_hash")],
        _latest_by_hash(),
    )
    return kept.select(
        "ingestion_id",
        _t("id_projeto_investimento").alias("project_id"),
        _t("id_historico_situacao_investimento").alias("event_source_id"),
        guard_date(json_text(v, "data_historico_situacao_investimento")).alias("event_date"),
        _t("descricao_historico_situacao_investimento").alias("source_status"),
        _t("justificativa_cancelada_paralisada").alias("justification"),
        _t("possui_tratativas_situacao_investimento").alias("treatment_indicator"),
        _t("fase_tratativas_situacao_investimento").alias("treatment_phase"),
        F.col("record_hash").alias("source_record_hash"),
    )


def stg_feasibility_study(raw_study: DataFrame) -> DataFrame:
    """One row per (load, project, type, normalised specification); case and spacing variants merge."""
    parsed = parse_payload(raw_study).select(
        "ingestion_id",
        "record_hash",
        "fetched_at",
        _t("id_projeto_investimento").alias("project_id"),
        _t("tipo_estudo_viabilidade").alias("study_type"),
        _t("especificacao_estudo_viabilidade").alias("study_specification"),
    )
    kept = keep_latest(
        parsed,
        [F.col("ingestion_id"), F.col("project_id"), F.col("study_type"), normalize_text(F.col("study_specification"))],
        _latest_by_hash(),
    )
    return kept.select(
        "ingestion_id",
        "project_id",
        "study_type",
        "study_specification",
        F.col("record_hash").alias("source_record_hash"),
    )
