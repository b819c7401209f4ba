"""Landed tables and the resource registry.

Each API resource lands in its own append-only raw table with the same
layout: ``(ingestion_id, page_number, page_size, record_index, payload,
record_hash, fetched_at)`` where ``payload`` is one JSON object as text.
The run, resource and page audit tables describe every load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# API resource name -> raw table it lands in, in the order a load reads them.
RAW_TABLE_BY_RESOURCE: dict[str, str] = {
    "data-atualizacao": "raw_source_update",
    "projeto-investimento": "raw_project",
    "geometria": "raw_geometry",
    "contrato": "raw_contract",
    "empenho": "raw_commitment",
    "execucao-fisica": "raw_physical_execution",
    "historico-situacao-cancelada-paralisada": "raw_status_history",
    "estudo-viabilidade": "raw_feasibility_study",
}

# Every resource a complete load must have finished successfully.
EXPECTED_RESOURCES: tuple[str, ...] = tuple(RAW_TABLE_BY_RESOURCE)

RAW_TABLES: tuple[str, ...] = tuple(RAW_TABLE_BY_RESOURCE.values())

AUDIT_TABLES: tuple[str, ...] = ("ingestion_run", "ingestion_resource", "ingestion_page", "page_inbox")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RawInputs:
    """Lazily opened landed tables under one folder.

    Each table is opened once per instance, so every plan built from the
    same instance shares one scan definition (Catalyst may then reuse
    exchanges between branches of one query).  With ``loads`` set, every
    table that has an ``ingestion_id`` is restricted to those loads, which is
    how an incremental build touches only new or re-run loads.
    """

    spark: SparkSession
    base_dir: str
    loads: tuple[str, ...] | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_table(self.spark, self.base_dir, name)
            if self.loads is not None and "ingestion_id" in df.columns:
                # Pushed to the scan (and pruned when the table is partitioned by load).
                df = df.filter(F.col("ingestion_id").isin(*self.loads))
            self._cache[name] = df
        return self._cache[name]
