"""Fan-out-safe metrics over the current snapshot.

Rules the metrics follow (they are what makes the numbers right):

* a count of projects is a count of *distinct* project ids;
* two one-to-many children of a project are never joined to each other
  raw: each is first reduced to one row per project, then joined;
* a measure repeated on child rows (the project's planned investment on
  every location row) is never summed; project amounts come from the
  one-row-per-project market relation.

Per-municipality rankings use ``max_by``/``min_by`` style aggregations over
a struct ordering key instead of a global sort, so they run as partial
(map-side) aggregations even when one municipality holds a large share of
all locations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.operators.current import IN_EXECUTION
from civicledger.operators.ranking import global_row_number
from civicledger.operators.skew import shuffled


def _geometry_places(locations: DataFrame) -> DataFrame:
    """Distinct (municipality, project) pairs from current geometry rows."""
    return (
        locations.filter((F.col("row_type") == "geometry") & F.col("municipality_name").isNotNull())
        .select("municipality_name", "project_id")
        .distinct()
    )


def projects_by_municipality(locations: DataFrame) -> DataFrame:
    return (
        locations.filter(F.col("row_type") == "geometry")
        .groupBy("municipality_name")
        .agg(F.count_distinct("project_id").alias("project_count"))
    )


def projects_by_organization(market: DataFrame) -> DataFrame:
    return market.groupBy("organization_name").agg(F.count_distinct("project_id").alias("project_count"))


def investment_by_organization(market: DataFrame) -> DataFrame:
    return market.groupBy("organization_name").agg(
        F.sum("planned_investment_amount").alias("planned_investment_amount"),
        F.count_distinct("project_id").alias("project_count"),
    )


def projects_by_registration_year(market: DataFrame) -> DataFrame:
    return market.groupBy("registration_year").agg(F.count_distinct("project_id").alias("project_count"))


def active_over_80_by_municipality(market: DataFrame, locations: DataFrame, executions: DataFrame) -> DataFrame:
    """Active projects with more than 80 % physical execution, per municipality.

    The execution child only filters projects (semi join); it is never
    joined to the location child.
    """
    places = _geometry_places(locations)
    active = (
        market.filter(F.col("source_status") == IN_EXECUTION)
        .select("project_id")
        .join(shuffled(executions.filter(F.col("percentage") > 80).select("project_id")), "project_id", "left_semi")
        .withColumn("_hit", F.lit(1))
    )
    return (
        places.join(shuffled(active), "project_id", "left")
        .groupBy("municipality_name")
        .agg(F.count_distinct(F.when(F.col("_hit") == 1, F.col("project_id"))).alias("project_count"))
    )


def _best(order: list[Column], payload: list[str]) -> Column:
    """``min`` over a struct whose leading fields encode the wanted order; payload rides along."""
    return F.min(F.struct(*order, *[F.col(c) for c in payload]))


def top_project_by_municipality(market: DataFrame, locations: DataFrame) -> DataFrame:
    """Per municipality, the located project with the largest planned investment (nulls last, then id)."""
    amount = F.col("planned_investment_amount")
    cands = _geometry_places(locations).join(
        shuffled(market.select("project_id", "project_name", "planned_investment_amount")), "project_id"
    )
    best = cands.groupBy("municipality_name").agg(
        _best(
            [amount.isNull().alias("_null"), (-amount).alias("_neg"), F.col("project_id").alias("_id")],
            ["project_id", "project_name", "planned_investment_amount"],
        ).alias("b")
    )
    return best.select("municipality_name", "b.project_id", "b.project_name", "b.planned_investment_amount")


def extreme_contracts_by_municipality(market: DataFrame, locations: DataFrame, contracts: DataFrame) -> DataFrame:
    """Cheapest and dearest contract of the projects located in each municipality.

    Each project's contracts are first reduced to its own cheapest and dearest
    (the ordering is total, so the municipality's extreme is the extreme of
    its projects' extremes); only those two rows per project meet the
    project's municipalities, never every contract times every place.
    """
    value = F.col("global_value")
    payload = ["project_id", "project_name", "contract_source_id", "supplier_name", "global_value"]
    tie = [
        F.col("contract_source_id").isNull().alias("_cnull"),
        F.col("contract_source_id").alias("_cid"),
        F.col("source_record_hash").alias("_hash"),
    ]
    low = [value.isNull().alias("_vnull"), value.alias("_v"), *tie]
    high = [value.isNull().alias("_vnull"), (-value).alias("_v"), *tie]
    named = contracts.join(market.select("project_id", "project_name"), "project_id", "left")
    per_project = named.groupBy("project_id").agg(_best(low, payload).alias("lo"), _best(high, payload).alias("hi"))
    agg = (
        _geometry_places(locations)
        .join(per_project, "project_id")
        .groupBy("municipality_name")
        .agg(F.min("lo").alias("lo"), F.min("hi").alias("hi"))
    )
    return agg.select(
        "municipality_name",
        F.explode(
            F.array(
                F.struct(F.lit("min").alias("extreme"), *[F.col(f"lo.{c}").alias(c) for c in payload]),
                F.struct(F.lit("max").alias("extreme"), *[F.col(f"hi.{c}").alias(c) for c in payload]),
            )
        ).alias("x"),
    ).select("municipality_name", "x.*")


def max_contract_by_organization(market: DataFrame, contracts: DataFrame) -> DataFrame:
    """Largest contract per organisation; organisations without contracts stay with null.

    Contracts are reduced to one row per project before the join.
    """
    per_project = contracts.groupBy("project_id").agg(F.max("global_value").alias("_max"))
    return (
        market.select("project_id", "organization_name")
        .join(per_project, "project_id", "left")
        .groupBy("organization_name")
        .agg(F.max("_max").alias("max_contract_value"))
    )


def contract_and_commitment_per_project(contracts: DataFrame, commitments: DataFrame) -> DataFrame:
    c = contracts.groupBy("project_id").agg(F.max("global_value").alias("max_contract_value"))
    m = commitments.groupBy("project_id").agg(F.sum("committed").alias("committed_total"))
    return c.join(shuffled(m), "project_id")


def child_counts_by_organization(market: DataFrame, contracts: DataFrame, participants: DataFrame) -> DataFrame:
    c = contracts.groupBy("project_id").agg(F.count_distinct("contract_source_id").alias("_contracts"))
    p = participants.groupBy("project_id").agg(F.count_distinct("organization_key").alias("_participants"))
    return (
        market.select("project_id", "organization_name")
        .join(shuffled(c), "project_id", "left")
        .join(shuffled(p), "project_id", "left")
        .groupBy("organization_name")
        .agg(F.sum("_contracts").alias("contract_count"), F.sum("_participants").alias("participant_count"))
    )


def contract_count(contracts: DataFrame) -> DataFrame:
    return contracts.agg(F.count_distinct("contract_source_id").alias("contract_count"))


def investment_ranking(market: DataFrame) -> DataFrame:
    """Rank of every current project by planned investment (a total order, so ranks are unique)."""
    ranked = global_row_number(
        market.select("project_id", "project_name", "planned_investment_amount"),
        [F.col("planned_investment_amount").desc_nulls_last(), F.col("project_id").asc()],
    )
    return ranked.select("project_id", "project_name", "planned_investment_amount", "rank")


def positive_investment_totals(market: DataFrame) -> DataFrame:
    return market.filter(F.col("planned_investment_amount") > 0).agg(
        F.count_distinct("project_id").alias("project_count"),
        F.sum("planned_investment_amount").alias("planned_investment_amount"),
    )


def project_count(market: DataFrame) -> DataFrame:
    return market.agg(F.count_distinct("project_id").alias("project_count"))


def in_execution_count(market: DataFrame) -> DataFrame:
    """Distinct current projects whose status is exactly the in-execution label."""
    return market.filter(F.col("source_status") == IN_EXECUTION).agg(F.count_distinct("project_id").alias("project_count"))


def status_recount(market: DataFrame) -> DataFrame:
    """Distinct current projects per source status (null is a group)."""
    return market.groupBy("source_status").agg(F.count_distinct("project_id").alias("project_count"))
