"""The transform job: write every cleaned and modelled table, check it, publish current views.

``materialize_warehouse`` writes the Silver tables of every load from the
raw records, then the Gold facts from the *written* Silver tables, each as
parquet partitioned by ``ingestion_id``.  Reading back at each layer border
cuts the lineage (a lost executor recomputes from the last written layer,
not from the raw JSON) and lets the one-row current-load filter prune
partitions of the Gold tables.  Writing uses dynamic partition overwrite,
so re-running a load replaces that load's partitions instead of appending.
Every table with a declared schema is conformed to it before it is written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicledger.operators import quality
from civicledger.plans.warehouse import Warehouse
from civicledger.schemas import BUILD_TABLES, TABLE_DDL, enforce
from civicledger.session import new_output_dir
from civicledger.sources import RawInputs

# Silver relations written besides the declared tables (exploded project collections).
SILVER_ITEMS = (
    "project_investment_items",
    "project_axis_items",
    "project_pins",
    "project_participants",
    "project_context_items",
    "project_ppa_elements",
)
SILVER_TABLES = tuple(t for t in BUILD_TABLES if t.startswith("stg_")) + SILVER_ITEMS
GOLD_TABLES = tuple(t for t in BUILD_TABLES if not t.startswith("stg_")) + (
    "project_locations",
    "bridge_project_axis_type",
    "bridge_project_pin",
    "bridge_project_participant",
    "bridge_project_ppa",
    "bridge_project_restriction_area",
    "bridge_project_photo_indicator",
)
# Snapshot-independent dimensions (no load column): rewritten whole after each build.
DIMENSION_TABLES = (
    "dim_organization",
    "dim_axis_type",
    "dim_supplier",
    "dim_ppa",
    "dim_restriction_area",
    "dim_location",
    "dim_intervention",
    "dim_funding_source",
)
# Write order: the kept project records (parsed payload as VARIANT) come first, so the
# typed project table and every collection explode from one parse of the JSON; the
# project spine comes before the facts that join to it.
# Relations of the current load that many queries start from; written after Gold as
# materialised views of the build (small: one load), so queries skip recomputing them.
CURRENT_TABLES = (
    "current_ingestion",
    "market_overview_current",
    "project_status_history_current",
)
LAYERS = (
    ("project_records",),
    SILVER_TABLES,
    ("fct_project_snapshot",),
    tuple(t for t in GOLD_TABLES if t != "fct_project_snapshot"),
)
# Current-load layers depend on every load (which one is current), so they are
# rewritten whole after each build from the complete Gold tables.
CURRENT_LAYERS = (
    DIMENSION_TABLES + CURRENT_TABLES,
    ("project_location_current", "project_coverage_current"),
)


@dataclass
class BuildResult:
    """Where the tables went and what the build found."""

    out_dir: str
    row_counts: DataFrame
    quality_failures: DataFrame
    warehouse: Warehouse


def _write(df: DataFrame, path: str, replace_all: bool = False) -> None:
    """Write partitioned by load (replacing only the loads present, or the whole table).

    A table without a load column is always replaced whole.
    """
    writer = df.write.mode("overwrite")
    if "ingestion_id" in df.columns:
        writer = writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic").partitionBy(
            "ingestion_id"
        )
    writer.parquet(path)


def _write_loads(spark: SparkSession, df: DataFrame, path: str, loads: tuple[str, ...]) -> None:
    """Replace what the table holds of ``loads``, also of those that have no rows any more.

    Dynamic overwrite replaces only partitions that get rows.  The write itself reports which loads did; what is left
    of the others is overwritten with an empty partition.
    """
    seen = Observation()
    _write(df.observe(seen, F.collect_set("ingestion_id").alias("loads")), path)
    gone = set(loads) - set(seen.get.get("loads") or ())
    if gone:
        stored = spark.read.schema(df.schema).parquet(path).filter(F.col("ingestion_id").isin(*gone))
        for row in stored.select("ingestion_id").distinct().collect():
            empty = spark.createDataFrame([], df.schema).drop("ingestion_id")
            empty.write.mode("overwrite").parquet(f"{path}/ingestion_id={row.ingestion_id}")


def _write_table(
    spark: SparkSession, source: Warehouse, table: str, out_dir: str, replace_all: bool = False
) -> DataFrame:
    df = getattr(source, table)
    if table in TABLE_DDL:
        df = enforce(df, table)
    path = f"{out_dir}/{table}"
    loads = source.raw.loads
    if loads is not None and not replace_all and "ingestion_id" in df.columns:
        _write_loads(spark, df, path, loads)
    else:
        _write(df, path, replace_all)
    # Read with the plan's schema: an empty table leaves no data file to infer it from.
    written = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    if loads is not None and "ingestion_id" in df.columns:
        # In an incremental build later layers see only the loads being rebuilt.
        written = written.filter(F.col("ingestion_id").isin(*loads))
    return written


def _write_layer(
    spark: SparkSession,
    source: Warehouse,
    tables: tuple[str, ...],
    out_dir: str,
    parallelism: int,
    replace_all: bool = False,
) -> dict[str, DataFrame]:
    """Write independent tables of one layer as concurrent Spark jobs.

    Tables of a layer depend only on earlier layers, so their jobs can share
    the cluster at once; small tables then no longer wait for each other.
    """
    plans = {t: getattr(source, t) for t in tables}  # build every plan on this thread first
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {t: pool.submit(_write_table, spark, source, t, out_dir, replace_all) for t in plans}
        written = {t: f.result() for t, f in futures.items()}
    # Relations built later read what was just written.
    source.with_tables(written)
    return written


def materialize_warehouse(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    parallelism: int = 4,
    loads: list[str] | None = None,
) -> tuple[str, Warehouse]:
    """Write Silver then Gold under ``out_dir``; return it and a warehouse reading the written tables.

    With ``loads``, only those loads are read and their partitions replaced, also
    where a load has no rows in a table any more; partitions of other loads
    already under ``out_dir`` stay as they are.
    """
    out_dir = out_dir or new_output_dir(spark, "warehouse")
    wh = Warehouse(RawInputs(spark, raw_dir, tuple(loads) if loads is not None else None))
    for layer in LAYERS:
        # A full build replaces whole tables: a load without rows any more must not keep its old ones.
        _write_layer(spark, wh, layer, out_dir, parallelism, replace_all=loads is None)
    # Record which loads this build covered, and in what state (one row per load; the run table is small).
    _load_states(wh.raw).withColumn("built_at", F.current_timestamp()).write.mode("append").parquet(
        f"{out_dir}/_built_loads"
    )
    if loads is not None:
        # Serve every load from the written tables, not only the rebuilt ones.
        wh = Warehouse.open(spark, raw_dir).with_tables(
            {t: spark.read.schema(getattr(wh, t).schema).parquet(f"{out_dir}/{t}") for layer in LAYERS for t in layer}
        )
    for layer in CURRENT_LAYERS:
        _write_layer(spark, wh, layer, out_dir, parallelism, replace_all=True)
    return out_dir, wh


def _load_states(raw: RawInputs) -> DataFrame:
    """``ingestion_id, state``: a hash of each load's audit row, which changes with its status or times."""
    return raw["ingestion_run"].select("ingestion_id", F.xxhash64(F.to_json(F.struct("*"))).alias("state"))


def unbuilt_loads(spark: SparkSession, raw_dir: str, out_dir: str) -> list[str]:
    """Loads that no build under ``out_dir`` has covered in their present state (one id per load)."""
    runs = _load_states(RawInputs(spark, raw_dir))
    try:
        built = spark.read.schema("ingestion_id string, state long, built_at timestamp").parquet(f"{out_dir}/_built_loads")
    except AnalysisException as exc:  # nothing written yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        latest = built.groupBy("ingestion_id").agg(F.max_by("state", "built_at").alias("state"))
        runs = runs.join(latest, ["ingestion_id", "state"], "left_anti")
    return sorted(r["ingestion_id"] for r in runs.collect())


def row_counts(w: Warehouse) -> DataFrame:
    """Rows per (table, load) of every declared table, for loads having rows."""
    return reduce(
        DataFrame.unionByName,
        [
            getattr(w, table)
            .groupBy("ingestion_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "ingestion_id", "row_count")
            for table in BUILD_TABLES
        ],
    )


def build_warehouse(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, loads: list[str] | None = None
) -> BuildResult:
    """Write all Silver and Gold tables (of every load, or of ``loads``) under ``out_dir`` and check them."""
    return finish_build(*materialize_warehouse(spark, raw_dir, out_dir, loads=loads))


def finish_build(out_dir: str, wh: Warehouse) -> BuildResult:
    """Check the written tables, store what the checks found beside them and publish the current views."""
    failures = quality_failures(wh)
    path = f"{out_dir}/quality_failures"
    failures.write.mode("overwrite").parquet(path)
    publish_current_views(wh)
    stored = wh.spark.read.schema(failures.schema).parquet(path)
    return BuildResult(out_dir=out_dir, row_counts=row_counts(wh), quality_failures=stored, warehouse=wh)


def quality_failures(w: Warehouse) -> DataFrame:
    """Count of offending rows per check (checks with no offending rows are absent)."""
    checks = {
        "dq_scope": quality.dq_scope(w.fct_project_snapshot, w.stg_project),
        "dq_snapshot_relationships": quality.dq_snapshot_relationships(
            w.fct_project_snapshot, w.fct_planned_investment, w.project_locations, w.fct_contract, w.fct_commitment
        ),
        "dq_published_has_source_date": quality.dq_published_has_source_date(w.ingestion_run),
        "dq_participant_identity": quality.dq_participant_identity(w.project_participants),
        "dq_integrity_suite": quality.dq_integrity_suite(w),
        "dq_unique_keys": quality.dq_unique_keys(w),
    }
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check"), "failures") for name, df in checks.items()],
    ).filter(F.col("failures") > 0)


def publish_current_views(w: Warehouse, prefix: str = "") -> list[str]:
    """Register the current-snapshot relations as temporary views (lazy; recomputed on read)."""
    names = []
    for view in quality.CURRENT_VIEWS + ("status_distribution_current",):
        name = f"{prefix}{view}"
        getattr(w, view).createOrReplaceTempView(name)
        names.append(name)
    return names
