"""What the source really sends: the structure of its records, and values that typing could not read."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.functions.canonical_json import value_as_written
from civicledger.operators.skew import shuffled

# Ship this module's code with its tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_HELD = 100_000  # counted paths that a task holds before it passes them on

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", type(None): "null"}


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _values(payload: str | None) -> Iterator[tuple[str, str, bool]]:
    """``path, type, is blank`` of a payload and every value inside it."""
    try:
        top = json.loads(payload, parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_refuse)
    except (TypeError, ValueError, RecursionError):
        yield "$", "invalid", False
        return
    todo = [("$", top)]
    while todo:
        path, value = todo.pop()
        yield path, JSON_TYPES[type(value)], isinstance(value, str) and not value.strip(" ")
        if isinstance(value, dict):
            todo.extend((f"{path}.{name}", inner) for name, inner in value.items())
        elif isinstance(value, list):
            todo.extend((f"{path}[]", inner) for inner in value)


def source_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """How often each path of the landed payloads holds each type of value, per table and load.

    Paths start at ``$``; a member adds ``.name``, the elements of an array add ``[]``.  Where an object repeats a
    name, its last value counts.  Null payloads, text that is not JSON and nesting beyond the parser's depth (thousands
    of levels) are ``invalid``.  Tasks add up their own rows first, so only counts are shuffled.
    """
    keys = ["table_name", "ingestion_id", "path", "value_type"]
    counts = ["record_count", "value_count", "blank_count"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, values, blanks = Counter(), Counter(), Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array([_encodable(key[i]) for key in values], pa.string()) for i in range(len(keys))]
            columns += [pa.array([c[key] for key in values], pa.int64()) for c in (records, values, blanks)]
            return pa.RecordBatch.from_arrays(columns, keys + counts)

        for batch in batches:
            for table, load, payload in zip(*[column.to_pylist() for column in batch.columns]):
                seen = set()
                for path, kind, blank in _values(payload):
                    key = (table, load, path, kind)
                    seen.add(key)
                    values[key] += 1
                    blanks[key] += blank
                records.update(seen)
                if len(values) >= MOST_HELD:
                    yield counted()
                    for counter in (records, values, blanks):
                        counter.clear()
        if values:
            yield counted()

    rows = [raw.select(F.lit(name).alias("table_name"), "ingestion_id", "payload") for name, raw in raw_tables.items()]
    schema = ", ".join([f"{k} string" for k in keys] + [f"{c} long" for c in counts])
    partial = reduce(DataFrame.unionByName, rows).mapInArrow(count, schema)
    return partial.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def _encodable(text: str | None) -> str | None:
    """Half of a surrogate pair, which JSON can escape but UTF-8 cannot hold, becomes a question mark."""
    return text and text.encode("utf-8", "replace").decode()


# Typed columns of each cleaned table and the payload member behind each.
TYPED_MEMBERS = {
    "stg_project": {
        "registration_date": "dt_cadastro",
        "registration_year": "ano_cadastro",
        "expected_start_date": "dt_inicial_prevista",
        "expected_end_date": "dt_final_prevista",
        "actual_start_date": "dt_inicial_efetiva",
        "actual_end_date": "dt_final_efetiva",
        "benefited_population": "populacao_beneficiada",
        "jobs_created_count": "qtd_empregos_gerados",
    },
    "project_investment_items": {"amount": "investimentos_previstos[].vl_investimento_previsto"},
    "project_axis_items": {
        "axis_id": "eixos_tipos[].id_eixo",
        "type_id": "eixos_tipos[].id_tipo",
        "subtype_id": "eixos_tipos[].id_subtipo",
    },
    "project_pins": {"latitude": "pins[].latitude", "longitude": "pins[].longitude"},
    "stg_geometry": {"geometry_id": "id_geometria", "ibge_code": "cod_ibge"},
    "stg_contract": {
        "validity_start_date": "vigencia_inicio_contrato",
        "validity_end_date": "vigencia_fim_contrato",
        "global_value": "valor_global_contrato",
        "accumulated_value": "valor_acumulado_contrato",
        "used_value": "valor_utilizado_pi_contrato",
        "included_value": "valor_incluido_contrato",
    },
    "stg_commitment": {
        "emission_date": "data_emissao",
        "committed": "valor_empenho",
        "to_settle": "aliquidar",
        "settled": "liquidado",
        "paid": "pago",
    },
    "stg_physical_execution": {
        "percentage": "percentual_execucao_fisica",
        "registration_at": "dt_cadastro_execucao",
        "update_date": "dt_atualizacao_execucao",
    },
    "stg_status_history": {"event_date": "data_historico_situacao_investimento"},
}


def _untyped(name: str, table: DataFrame) -> DataFrame:
    """Rows of a cleaned table with a null in a typed column: ``missing`` lists these columns and their JSON paths."""

    def entry(column: str, member: str):
        before, *after = member.split("[]")
        path = F.lit(f"$.{before}")
        if after:
            path = F.concat(path, F.lit("["), (F.col("position") - 1).cast("string"), F.lit(f"]{after[0]}"))
        return F.when(F.col(column).isNull(), F.struct(F.lit(column).alias("column_name"), path.alias("path")))

    missing = F.array_compact(F.array(*[entry(*item) for item in TYPED_MEMBERS[name].items()]))
    return table.select(
        F.lit(name).alias("table_name"), "ingestion_id", F.col("source_record_hash").alias("record_hash"), missing.alias("missing")
    ).filter(F.size("missing") > 0)


def unreadable_values(tables: Mapping[str, DataFrame], raw: DataFrame) -> DataFrame:
    """Source texts that were filled in but came out as null, counted per table, column and load.

    ``tables`` are cleaned tables made from the records in ``raw``.  Nulls are looked up in the payload of their
    record; a missing member, JSON null and blanks are no loss.  Only what is left is read in its original spelling.
    """
    key = ["ingestion_id", "record_hash"]
    rows = reduce(DataFrame.unionByName, [_untyped(name, table) for name, table in tables.items()])
    payloads = raw.select(*key, "payload").dropDuplicates(key).withColumn("v", F.try_parse_json("payload"))
    filled = (
        rows.join(shuffled(payloads), key)
        .select("table_name", "ingestion_id", "payload", "v", F.explode("missing").alias("m"))
        .filter(F.trim(F.try_variant_get("v", F.col("m.path"), "string")) != "")
    )
    return (
        filled.select("table_name", "m.column_name", "ingestion_id", value_as_written(F.col("payload"), F.col("m.path")).alias("source_text"))
        .groupBy("table_name", "column_name", "ingestion_id", "source_text")
        .agg(F.count("*").alias("value_count"))
    )
