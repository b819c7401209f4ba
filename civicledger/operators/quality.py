"""Data-quality checks: each returns the offending rows (no rows = pass).

Orphan checks are ``left_anti`` joins (no row pairs are ever emitted);
grain checks are ``groupBy ... having count > 1``; reconciliations are full
outer joins of per-load aggregates, each side reduced to one row per load
before the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.functions import clean_text, json_text, sentinel
from civicledger.operators.audit import RUN_STATES
from civicledger.operators.current import IN_EXECUTION
from civicledger.operators.gold import SCOPE_NATURE, SCOPE_SPECIES, SCOPE_UF
from civicledger.operators.skew import shuffled

DEC = "decimal(38,6)"
_SNAP = ["ingestion_id", "project_id"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def latest_succeeded_run(runs: DataFrame) -> DataFrame:
    """The newest succeeded load, ignoring whether its resources completed."""
    return (
        runs.filter(F.col("status") == "succeeded")
        .orderBy(
            F.col("finished_at").desc_nulls_first(),
            F.col("source_updated_at").desc_nulls_first(),
            F.col("ingestion_id").desc_nulls_first(),
        )
        .limit(1)
        .select("ingestion_id", "source_updated_at", F.col("finished_at").alias("ingested_at"))
    )


def dq_current_is_latest(runs: DataFrame, current: DataFrame) -> DataFrame:
    """One row when the published load differs from the latest succeeded one (both ≤ 1 row).

    Both sides are stacked and folded into one row by a global aggregation,
    so no join is needed to compare them (either side may be absent).
    """
    cols = ["ingestion_id", "source_updated_at", "ingested_at"]
    stacked = latest_succeeded_run(runs).select(F.lit("e").alias("side"), *cols).unionByName(
        current.select(F.lit("p").alias("side"), *cols)
    )

    def pick(side: str, c: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(c)))

    both = stacked.agg(
        pick("e", "ingestion_id").alias("e_id"),
        pick("p", "ingestion_id").alias("p_id"),
        pick("e", "source_updated_at").alias("expected_source_updated_at"),
        pick("p", "source_updated_at").alias("published_source_updated_at"),
        pick("e", "ingested_at").alias("expected_ingested_at"),
        pick("p", "ingested_at").alias("published_ingested_at"),
    )
    differs = (
        ~F.col("e_id").eqNullSafe(F.col("p_id"))
        | ~F.col("expected_source_updated_at").eqNullSafe(F.col("published_source_updated_at"))
        | ~F.col("expected_ingested_at").eqNullSafe(F.col("published_ingested_at"))
    )
    return both.filter(differs).select(
        F.coalesce("e_id", "p_id").alias("ingestion_id"),
        "expected_source_updated_at",
        "published_source_updated_at",
        "expected_ingested_at",
        "published_ingested_at",
    )


def _grain(df: DataFrame, view: str, cols: list[str]) -> DataFrame:
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(view).alias("view_name"),
            F.concat_ws("||", *[sentinel(F.col(c)) for c in cols]).alias("grain_value"),
            "row_count",
        )
    )


LOCATION_GRAIN = ["project_id", "geometry_id", "municipality_name", "ibge_code", "uf", "pin_name", "latitude", "longitude"]


def dq_view_grain(market: DataFrame, investment: DataFrame, locations: DataFrame) -> DataFrame:
    return _union(
        [
            _grain(market, "market_overview_current", ["project_id"]),
            _grain(investment, "project_investment_current", ["project_id", "funding_source_name"]),
            _grain(locations, "project_location_current", LOCATION_GRAIN),
        ]
    )


def dq_scope(spine: DataFrame, projects: DataFrame) -> DataFrame:
    """Modelled snapshots whose source row violates the scope values (null counts as a violation)."""
    scope = projects.select(*_SNAP, "uf_principal", "nature_intervention", "species_intervention")
    bad = (
        ~F.col("uf_principal").eqNullSafe(F.lit(SCOPE_UF))
        | ~F.col("nature_intervention").eqNullSafe(F.lit(SCOPE_NATURE))
        | ~F.col("species_intervention").eqNullSafe(F.lit(SCOPE_SPECIES))
    )
    return spine.select(*_SNAP).join(scope, _SNAP, "left").filter(bad).select(*_SNAP)


def dq_snapshot_relationships(
    spine: DataFrame, investments: DataFrame, locations: DataFrame, contracts: DataFrame, commitments: DataFrame
) -> DataFrame:
    parents = spine.select(*_SNAP)
    return _union(
        [
            child.select(*_SNAP).join(shuffled(parents), _SNAP, "left_anti").select(F.lit(name).alias("failure_type"), *_SNAP)
            for name, child in (
                ("planned_investment", investments),
                ("location", locations),
                ("contract", contracts),
                ("commitment", commitments),
            )
        ]
    )


def dq_coordinates(locations: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    bad = (lat.isNotNull() & ((lat < -90) | (lat > 90))) | (lon.isNotNull() & ((lon < -180) | (lon > 180)))
    return locations.filter(bad).select("project_id", "pin_name", "latitude", "longitude")


def dq_participant_identity(participants: DataFrame) -> DataFrame:
    return participants.filter(
        clean_text(F.col("organization_name")).isNull() & clean_text(F.col("organization_cnpj")).isNull()
    ).select("ingestion_id", "source_record_hash", "role")


def dq_published_has_source_date(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("status").isin("succeeded", "skipped") & F.col("source_updated_at").isNull()).select(
        "ingestion_id", "status"
    )


def _reconcile(silver: DataFrame, gold: DataFrame, name: str) -> DataFrame:
    zero = F.lit(0).cast(DEC)
    return (
        silver.join(gold, "ingestion_id", "full_outer")
        .select(
            F.lit(name).alias("reconciliation_name"),
            "ingestion_id",
            F.coalesce(F.col("s").cast(DEC), zero).alias("silver_value"),
            F.coalesce(F.col("g").cast(DEC), zero).alias("gold_value"),
        )
        .filter(F.col("silver_value") != F.col("gold_value"))
    )


def dq_silver_gold_reconcile(
    projects: DataFrame, investment_items: DataFrame, runs: DataFrame, spine: DataFrame, investments: DataFrame
) -> DataFrame:
    """Per load, in-scope project counts and investment totals of the cleaned vs the modelled layer."""
    succeeded = runs.filter(F.col("status") == "succeeded").select("ingestion_id")
    silver_projects = (
        projects.filter(
            F.col("project_id").isNotNull()
            & (F.col("uf_principal") == SCOPE_UF)
            & (F.col("nature_intervention") == SCOPE_NATURE)
            & (F.col("species_intervention") == SCOPE_SPECIES)
        )
        .join(succeeded, "ingestion_id", "left_semi")
        .select(*_SNAP)
    )
    s_count = silver_projects.groupBy("ingestion_id").agg(F.count(F.lit(1)).alias("s"))
    s_sum = (
        investment_items.join(shuffled(silver_projects), _SNAP, "left_semi")
        .groupBy("ingestion_id")
        .agg(F.sum("amount").alias("s"))
    )
    g_count = spine.groupBy("ingestion_id").agg(F.count(F.lit(1)).alias("g"))
    g_sum = investments.groupBy("ingestion_id").agg(F.sum("planned_investment_amount").alias("g"))
    return _reconcile(s_count, g_count, "project_count").unionByName(
        _reconcile(s_sum, g_sum, "planned_investment_amount")
    )


METADATA_METRICS = (
    "project_count",
    "planned_investment_count",
    "location_count",
    "municipality_count",
    "execution_project_count",
)


def dq_metadata_reconcile(
    metadata: DataFrame, spine: DataFrame, investments: DataFrame, locations: DataFrame, current: DataFrame
) -> DataFrame:
    """Snapshot summary against counts recomputed straight from the facts of the current load."""
    cur = current.select("ingestion_id")
    p = spine.join(cur, "ingestion_id", "left_semi").agg(
        F.count(F.lit(1)).alias("project_count"),
        F.count_if(F.col("source_status") == IN_EXECUTION).alias("execution_project_count"),
    )
    i = investments.join(cur, "ingestion_id", "left_semi").agg(F.count(F.lit(1)).alias("planned_investment_count"))
    loc = locations.join(cur, "ingestion_id", "left_semi").agg(
        F.count(F.lit(1)).alias("location_count"), F.count_distinct("ibge_code").alias("municipality_count")
    )
    # Three global one-row aggregates side by side, as scalar subqueries.
    recomputed = p.select(
        "project_count",
        "execution_project_count",
        i.select("planned_investment_count").scalar().alias("planned_investment_count"),
        loc.select("location_count").scalar().alias("location_count"),
        loc.select("municipality_count").scalar().alias("municipality_count"),
    ).filter(current.agg(F.count(F.lit(1)).alias("n")).scalar() > 0)  # without a current load there is no summary
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in METADATA_METRICS])
    )
    pub = metadata.select(stacked.alias("x")).select("x.metric", F.col("x.v").alias("published_value"))
    rec = recomputed.select(stacked.alias("x")).select("x.metric", F.col("x.v").alias("recomputed_value"))
    return (
        pub.join(rec, "metric", "full_outer")
        .filter(~F.col("published_value").eqNullSafe(F.col("recomputed_value")))
        .select("metric", "published_value", "recomputed_value")
    )


def dq_staging_keeps_snapshots(raw_project: DataFrame, projects: DataFrame) -> DataFrame:
    seen = (
        raw_project.select(
            "ingestion_id",
            clean_text(json_text(F.try_parse_json("payload"), "id_projeto_investimento")).alias("project_id"),
        )
        .filter(F.col("project_id").isNotNull())
        .distinct()
    )
    return seen.join(projects.select(*_SNAP), _SNAP, "left_anti")


# What a value must meet wherever a modelled table has a column of that name.
VALUE_RULES = {
    "percentage": "between 0 and 100",
    "latitude": "between -90 and 90",
    "longitude": "between -180 and 180",
    "record_count": ">= 1",
    "source_record_count": ">= 1",
    "source_count": ">= 1",
}
# Columns that name a row in a report, as far as a table has them.
NAMING_COLUMNS = ("ingestion_id", "project_id", "role", "position", "source_record_hash", "organization_key", "funding_source_name")


def modelled_tables(w) -> dict[str, DataFrame]:
    """All facts, bridges and dimensions of a warehouse, by name."""
    return {name: getattr(w, name) for name in dir(w) if name.startswith(("fct_", "bridge_", "dim_"))}


def _row_name(df: DataFrame) -> Column:
    return F.concat_ws(":", *[F.col(c).cast("string") for c in NAMING_COLUMNS if c in df.columns]).alias("record_key")


def missing_targets(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Rows that refer to a project snapshot or to a dimension row that does not exist.

    The references follow from the columns: a table with a load and a project refers to that project's snapshot, and one
    with a column named like the key of a dimension (its first column) refers to that dimension.  A null key refers to nothing.
    """
    keys = {df.columns[0]: name for name, df in tables.items() if name.startswith("dim_")}
    broken = []
    for name, df in tables.items():
        references = [([c], keys[c]) for c in df.columns if c in keys and not name.startswith("dim_")]
        if set(_SNAP) <= set(df.columns) and name != "fct_project_snapshot":
            references.append((list(_SNAP), "fct_project_snapshot"))
        for columns, target in references:
            failure = F.lit(f"{name}.{columns[-1]} not in {target}").alias("failure_type")
            rows = df.dropna(subset=columns)
            broken.append(rows.join(tables[target].select(*columns).distinct(), columns, "left_anti").select(failure, _row_name(df)))
    return broken


def values_out_of_range(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Rows that break a value rule, each table read once for all of its rules."""
    broken = []
    for name, df in tables.items():
        rules = [f"{column} {rule}" for column, rule in VALUE_RULES.items() if column in df.columns]
        if rules:
            failures = F.array_compact(F.array(*[F.when(~F.expr(rule), f"{name}: {rule}") for rule in rules]))
            broken.append(df.select(F.explode(failures).alias("failure_type"), _row_name(df)))
    return broken


def inconsistent_coverage(coverage: DataFrame) -> DataFrame:
    """Sections that show more records than arrived, or whose flag disagrees with what they show."""
    shown, arrived = F.col("display_record_count"), F.col("source_record_count")
    wrong = (shown > arrived) | ~F.col("has_data").eqNullSafe(shown > 0)
    name = F.concat_ws(":", "ingestion_id", "project_id", "section_name").alias("record_key")
    return coverage.filter(wrong).select(F.lit("coverage disagrees with its records").alias("failure_type"), name)


def repeated_events(history: DataFrame) -> DataFrame:
    """Semantic status events that a project lists more than once."""
    event = ["ingestion_id", "project_id", "semantic_key"]
    repeated = history.groupBy(*event).count().filter("count > 1")
    return repeated.select(F.lit("repeated status event").alias("failure_type"), F.concat_ws(":", *event).alias("record_key"))


def dq_integrity_suite(w) -> DataFrame:
    """Rows of the modelled tables that refer to nothing, hold impossible values or contradict each other.

    Returns ``failure_type`` (what is wrong, and where) and ``record_key``.
    """
    tables = modelled_tables(w)
    views = [inconsistent_coverage(w.project_coverage_current), repeated_events(w.project_status_history_current)]
    return _union(missing_targets(tables) + values_out_of_range(tables) + views)


# Published current relations checked by dq_views_use_current.
CURRENT_VIEWS = (
    "market_overview_current",
    "project_investment_current",
    "project_location_current",
    "project_status_history_current",
    "project_commitment_totals_current",
    "project_coverage_current",
    "project_participant_current",
    "contract_current",
    "commitment_current",
    "execution_current",
    "feasibility_study_current",
    "project_detail_current",
    "project_axis_type_current",
    "project_ppa_current",
    "project_restriction_area_current",
    "project_photo_indicator_current",
    "snapshot_metadata_current",
)


def dq_views_use_current(w) -> DataFrame:
    """(view_name, ingestion_id) pairs of published current views that are not the current load."""
    loads = _union(
        [getattr(w, v).select(F.lit(v).alias("view_name"), "ingestion_id").distinct() for v in CURRENT_VIEWS]
    )
    return loads.join(w.current_ingestion.select("ingestion_id"), "ingestion_id", "left_anti").select(
        "view_name", "ingestion_id"
    )


# Declared keys of every modelled table: table -> key columns (all must be non-null and unique).
DECLARED_KEYS = {
    "stg_project": ["ingestion_id", "source_record_hash"],
    "stg_geometry": ["ingestion_id", "source_record_hash"],
    "stg_contract": ["ingestion_id", "source_record_hash"],
    "stg_physical_execution": ["ingestion_id", "source_record_hash"],
    "stg_status_history": ["ingestion_id", "source_record_hash"],
    "stg_feasibility_study": ["ingestion_id", "source_record_hash"],
    "fct_project_snapshot": ["project_snapshot_key"],
    "fct_planned_investment": ["ingestion_id", "project_id", "funding_source_name"],
    "fct_contract": ["ingestion_id", "source_record_hash"],
    "fct_commitment": ["ingestion_id", "source_record_hash"],
    "fct_physical_execution": ["ingestion_id", "source_record_hash"],
    "fct_status_event": ["ingestion_id", "source_record_hash"],
    "fct_feasibility_study": ["ingestion_id", "source_record_hash"],
    "project_locations": ["ingestion_id", "source_record_hash"],
    "dim_organization": ["organization_key"],
    "dim_axis_type": ["axis_type_key"],
    "dim_ppa": ["ppa_key"],
    "project_participants": ["ingestion_id", "source_record_hash", "role", "organization_key"],
}
# Key columns that may legitimately be null (a null is its own group).
NULLABLE_KEY_COLUMNS = {("fct_planned_investment", "funding_source_name")}


def dq_unique_keys(w) -> DataFrame:
    """Rows ``(table_name, check, key_value, row_count)`` for duplicated or null declared keys.

    Each table is read and grouped once for both checks.
    """
    parts = []
    for table, cols in DECLARED_KEYS.items():
        required = [F.col(c) for c in cols if (table, c) not in NULLABLE_KEY_COLUMNS]
        repeated = F.when(F.col("row_count") > 1, F.lit("unique"))
        has_null = F.when(reduce(lambda a, b: a | b, [c.isNull() for c in required]), F.lit("not_null"))
        parts.append(
            getattr(w, table)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(repeated.isNotNull() | has_null.isNotNull())
            .withColumn("check", F.explode(F.array_compact(F.array(repeated, has_null))))
            .select(
                F.lit(table).alias("table_name"),
                "check",
                F.concat_ws("||", *[sentinel(F.col(c)) for c in cols]).alias("key_value"),
                # Different keys may have one text: null keys are counted by text, repeated ones each for itself.
                F.when(F.col("check") == "unique", F.to_json(F.struct(*cols))).alias("key"),
                "row_count",
            )
        )
    counted = _union(parts).groupBy("table_name", "check", "key_value", "key").agg(F.sum("row_count").alias("row_count"))
    return counted.drop("key")


def dq_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows per (table, column) with a null where the column is declared not null."""
    return _union(
        [
            df.filter(F.col(c).isNull()).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "row_count"
            )
            for c in columns
        ]
    ).filter(F.col("row_count") > 0)


def dq_accepted_values(df: DataFrame, table: str, column: str, accepted: list[str]) -> DataFrame:
    """Values of ``column`` outside its declared domain, with their counts (nulls are not checked)."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
    )


def dq_relationships(child: DataFrame, parent: DataFrame, on: list[str], name: str) -> DataFrame:
    """Child keys (non-null) with no parent row: a declared foreign key that does not hold."""
    keys = child.select(*on).dropna()
    return keys.join(parent.select(*on).distinct(), on, "left_anti").select(F.lit(name).alias("relationship"), *on)


def dq_declared_domains(w) -> DataFrame:
    """Declared domain checks: run states and resource states of the audit tables."""
    return dq_accepted_values(w.ingestion_run, "ingestion_run", "status", list(RUN_STATES)).unionByName(
        dq_accepted_values(w.ingestion_resource, "ingestion_resource", "status", ["running", "succeeded", "failed"])
    )
