"""Dashboard data operators: filters, headline figures and derived labels.

The dashboard filters current projects by nine combined criteria and then
computes its figures on the surviving set.  Here the surviving set never
leaves Spark: it is a DataFrame of project ids that later plans join with
``left_semi`` (no id list travels through the Spark driver).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger.functions import NOT_INFORMED, blank_to_null, label, strip_outer_whitespace, utc_date
from civicledger.operators.current import IN_EXECUTION
from civicledger.operators.ranking import grouped_row_number
from civicledger.operators.skew import shuffled

# Planned-investment bands: (inclusive upper bound, label), then the label above the last bound.
INVESTMENT_BANDS = (
    (1_000_000, "Até R$ 1 mi"),
    (10_000_000, "R$ 1 mi a R$ 10 mi"),
    (50_000_000, "R$ 10 mi a R$ 50 mi"),
    (200_000_000, "R$ 50 mi a R$ 200 mi"),
)
TOP_BAND = "Acima de R$ 200 mi"

# Registration periods relative to the snapshot date: name -> months back (None = calendar year).
PERIODS = {
    "last_1_month": 1,
    "last_3_months": 3,
    "last_6_months": 6,
    "last_12_months": 12,
    "current_year": None,
}
# Period parameter values accepted by the combined filter -> period name.
PERIOD_PARAMETERS = {
    "last_1": "last_1_month",
    "last_3": "last_3_months",
    "last_6": "last_6_months",
    "last_12": "last_12_months",
    "current_year": "current_year",
}

# Filter name -> market_overview_current column whose label it selects.
MARKET_FILTERS = {
    "organization_name": "organization_name",
    "source_status": "source_status",
    "axis_name": "axis_name",
    "type_name": "type_name",
    "subtype_name": "subtype_name",
}


@dataclass(frozen=True)
class DashboardFilters:
    """Selections of the dashboard; an empty set (or ``period=None``) filters nothing."""

    municipality: frozenset[str] = field(default_factory=frozenset)
    organization: frozenset[str] = field(default_factory=frozenset)
    status: frozenset[str] = field(default_factory=frozenset)
    axis: frozenset[str] = field(default_factory=frozenset)
    type: frozenset[str] = field(default_factory=frozenset)
    subtype: frozenset[str] = field(default_factory=frozenset)
    investment_band: frozenset[str] = field(default_factory=frozenset)
    registration_year: frozenset[str] = field(default_factory=frozenset)
    period: str | None = None


def investment_band(amount: Column) -> Column:
    """Band label of a planned-investment amount (null is not informed)."""
    expr = F.when(amount.isNull(), F.lit(NOT_INFORMED))
    for bound, name in INVESTMENT_BANDS:
        expr = expr.when(amount <= F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit(TOP_BAND))


def reference_date(current: DataFrame) -> Column:
    """The UTC date of the current load's source update time, as a scalar subquery (null without a load)."""
    return current.select(utc_date(F.col("source_updated_at")).alias("ref")).scalar()


def in_period(date: Column, ref: Column, period: str) -> Column:
    months = PERIODS[period]
    if months is None:
        return F.year(date) == F.year(ref)
    return date.between(F.add_months(ref, -months), ref)


def investment_bands(market: DataFrame) -> DataFrame:
    return market.select("project_id", investment_band(F.col("planned_investment_amount")).alias("band"))


def registration_period_projects(market: DataFrame, current: DataFrame) -> DataFrame:
    """Projects registered in each dashboard period, relative to the snapshot date."""
    ref = reference_date(current)
    periods = F.array(*[F.lit(p) for p in PERIODS])
    rows = market.filter(F.col("registration_date").isNotNull()).select(
        "project_id", "registration_date", F.explode(periods).alias("period")
    )
    cond = None
    for p in PERIODS:
        c = (F.col("period") == p) & in_period(F.col("registration_date"), ref, p)
        cond = c if cond is None else cond | c
    return rows.filter(cond).select("period", "project_id")


def filter_projects(
    market: DataFrame, locations: DataFrame, current: DataFrame, filters: DashboardFilters | None = None
) -> DataFrame:
    """Ids of the current projects passing all selected filters (one row per project)."""
    f = filters or DashboardFilters()
    out = market
    selections = {
        "organization_name": f.organization,
        "source_status": f.status,
        "axis_name": f.axis,
        "type_name": f.type,
        "subtype_name": f.subtype,
    }
    for column, chosen in selections.items():
        if chosen:
            out = out.filter(label(F.col(column)).isin(*sorted(chosen)))
    if f.investment_band:
        out = out.filter(investment_band(F.col("planned_investment_amount")).isin(*sorted(f.investment_band)))
    if f.registration_year:
        out = out.filter(label(F.col("registration_year").cast("string")).isin(*sorted(f.registration_year)))
    if f.period:
        period = PERIOD_PARAMETERS.get(f.period, f.period)
        if period not in PERIODS:
            raise ValueError(f"unknown registration period {f.period!r}")
        out = out.filter(
            F.col("registration_date").isNotNull()
            & in_period(F.col("registration_date"), reference_date(current), period)
        )
    if f.municipality and locations is None:
        out = filter_by_municipality_text(out, f.municipality)
    elif f.municipality:
        located = locations.filter(label(F.col("municipality_name")).isin(*sorted(f.municipality))).select(
            "project_id"
        )
        out = out.join(shuffled(located), "project_id", "left_semi")
    return out.select("project_id")


def filtered_kpis(
    market: DataFrame, locations: DataFrame, current: DataFrame, filters: DashboardFilters | None = None
) -> DataFrame:
    """Headline figures of the filtered set, as one row (0 counts for an empty set)."""
    f = filters or DashboardFilters()
    chosen = filter_projects(market, locations, current, f)
    projects = market.join(shuffled(chosen), "project_id", "left_semi").agg(
        F.count(F.lit(1)).alias("project_count"),
        F.sum("planned_investment_amount").alias("planned_investment_amount"),
        F.count_if(F.col("source_status") == IN_EXECUTION).alias("execution_project_count"),
    )
    geo = locations.filter(F.col("row_type") == "geometry").join(shuffled(chosen), "project_id", "left_semi")
    if f.municipality:
        geo = geo.filter(label(F.col("municipality_name")).isin(*sorted(f.municipality)))
    municipalities = geo.agg(F.count_distinct("ibge_code")).scalar()
    return projects.select(
        "project_count",
        "planned_investment_amount",
        municipalities.alias("municipality_count"),
        "execution_project_count",
    )


def filtered_status_counts(
    market: DataFrame, locations: DataFrame, current: DataFrame, filters: DashboardFilters | None = None
) -> DataFrame:
    chosen = filter_projects(market, locations, current, filters)
    counts = market.join(shuffled(chosen), "project_id", "left_semi").groupBy("source_status").agg(
        F.count(F.lit(1)).alias("project_count")
    )
    # The status list is small (one row per distinct status), so one ordered window is fine.
    w = Window.orderBy(F.col("project_count").desc(), F.col("source_status").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))


def partial_data_flags(market: DataFrame, locations: DataFrame) -> DataFrame:
    per_project = locations.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("incomplete"),
    )
    return market.join(per_project, "project_id", "left").select(
        "project_id",
        F.col("n").isNull().alias("no_location"),
        F.coalesce(F.col("incomplete") > 0, F.lit(False)).alias("missing_coordinates"),
        F.col("planned_investment_amount").isNull().alias("missing_investment"),
    )


def map_points(locations: DataFrame) -> DataFrame:
    return locations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "project_id", "pin_name", "latitude", "longitude"
    )


def filter_options(market: DataFrame, locations: DataFrame) -> DataFrame:
    """Option lists of the dashboard filters: missing label last, then case-insensitive order."""
    parts = [market.select(F.lit(name).alias("filter_name"), label(F.col(col)).alias("option")) for name, col in MARKET_FILTERS.items()]
    parts.append(locations.select(F.lit("municipality_name").alias("filter_name"), label(F.col("municipality_name")).alias("option")))
    options = parts[0]
    for p in parts[1:]:
        options = options.unionByName(p)
    options = options.distinct()
    # Option lists can be long (every municipality, every organisation), so the
    # numbering is range-partitioned instead of one window task per filter.
    numbered = grouped_row_number(
        options,
        ["filter_name"],
        [(F.col("option") == NOT_INFORMED).asc(), F.lower(F.col("option")).asc(), F.col("option").asc()],
        "position",
    )
    return numbered.select("filter_name", "option", F.col("position").cast("int").alias("position"))


_LOCATION_ORDER = ["municipality_name", "ibge_code", "geometry_id", "latitude", "longitude", "uf", "pin_name"]
POINT_NOTE = "Ponto de referência informado pela fonte"
NO_LOCATION_NOTE = "Não informado pela fonte"


def project_location_label(market: DataFrame, locations: DataFrame) -> DataFrame:
    """One readable location label per project.

    Distinct ``municipality — UF`` labels in first-seen order of the sorted
    location rows; else a note that a reference point exists; else not informed.
    """
    name = blank_to_null(strip_outer_whitespace(F.col("municipality_name")))
    uf = blank_to_null(strip_outer_whitespace(F.col("uf")))
    w = Window.partitionBy("project_id").orderBy(*[F.col(c).asc_nulls_last() for c in _LOCATION_ORDER])
    rows = locations.select(
        "project_id",
        F.when(name.isNotNull(), F.when(uf.isNotNull(), F.concat(name, F.lit(" — "), uf)).otherwise(name)).alias("lbl"),
        blank_to_null(strip_outer_whitespace(F.col("pin_name"))).isNotNull().alias("has_pin"),
        *_LOCATION_ORDER,
    ).withColumn("seq", F.row_number().over(w))
    firsts = rows.filter(F.col("lbl").isNotNull()).groupBy("project_id", "lbl").agg(F.min("seq").alias("seq"))
    labels = firsts.groupBy("project_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("seq", "lbl"))), lambda x: x["lbl"]), ", "
        ).alias("names")
    )
    pins = rows.groupBy("project_id").agg(F.max(F.col("has_pin").cast("int")).alias("has_pin"))
    return (
        market.select("project_id")
        .join(labels, "project_id", "left")
        .join(pins, "project_id", "left")
        .select(
            "project_id",
            F.coalesce(
                F.col("names"),
                F.when(F.col("has_pin") == 1, F.lit(POINT_NOTE)),
                F.lit(NO_LOCATION_NOTE),
            ).alias("location_label"),
        )
    )


def project_coverage_label(coverage: DataFrame) -> DataFrame:
    return (
        coverage.groupBy("project_id")
        .agg(
            F.count_if(F.col("has_data")).alias("sections_with_data"),
            F.count(F.lit(1)).alias("sections_total"),
        )
        .withColumn(
            "coverage_label",
            F.concat(
                F.col("sections_with_data").cast("string"), F.lit(" de "), F.col("sections_total").cast("string"), F.lit(" blocos")
            ),
        )
    )


DECLARED_MISSING = "NÃO INFORMADO PELA FONTE"


def study_divergence(current_projects: DataFrame, current_studies: DataFrame) -> DataFrame:
    """Declared feasibility-study flag against whether study rows actually arrived."""
    has = current_studies.select("project_id").distinct().withColumn("_has", F.lit(True))
    declared = F.coalesce(
        blank_to_null(F.upper(strip_outer_whitespace(F.col("feasibility_study_indicator")))), F.lit(DECLARED_MISSING)
    )
    observed = F.when(F.col("_has"), F.lit("SIM")).otherwise(F.lit("NÃO"))
    return (
        current_projects.join(has, "project_id", "left")
        .select("project_id", declared.alias("declared"), observed.alias("observed"))
        .withColumn(
            "diverges", (F.col("declared") != F.lit(DECLARED_MISSING)) & (F.col("declared") != F.col("observed"))
        )
    )


def unique_project_lookup(market: DataFrame) -> DataFrame:
    """Project id for each name carried by exactly one current project row."""
    return (
        market.filter(F.col("project_name").isNotNull())
        .groupBy("project_name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("project_id").alias("project_id"))
        .filter(F.col("n") == 1)
        .select("project_name", "project_id")
    )


def status_history_head(history: DataFrame, limit: int = 10) -> DataFrame:
    """First ``limit`` semantic events per project, newest first, with the project's total."""
    w = Window.partitionBy("project_id").orderBy(F.col("event_date").desc_nulls_last(), F.col("semantic_key").asc())
    total = Window.partitionBy("project_id")
    return (
        history.withColumn("position", F.row_number().over(w))
        .withColumn("total_count", F.count(F.lit(1)).over(total))
        .filter(F.col("position") <= limit)
        .select("project_id", "semantic_key", "position", "event_date", "source_status", "total_count")
    )


def funding_share(investments: DataFrame, market: DataFrame) -> DataFrame:
    """Each funding source's share of its project's planned investment, bar width clamped to 0..100."""
    present = investments.filter(F.col("planned_investment_amount").isNotNull())
    sums = present.groupBy("project_id").agg(F.sum("planned_investment_amount").alias("_sum"))
    totals = market.select("project_id", F.col("planned_investment_amount").alias("_total")).join(
        sums, "project_id", "left"
    )
    total = F.coalesce(F.col("_total"), F.col("_sum"))
    share = F.when(
        total > 0, F.col("planned_investment_amount").cast("double") / total.cast("double") * F.lit(100.0)
    ).otherwise(F.lit(0.0))
    return (
        present.join(totals, "project_id", "left")
        .select("project_id", "funding_source_name", share.alias("share_pct"))
        .withColumn("bar_width", F.least(F.greatest(F.col("share_pct"), F.lit(0.0)), F.lit(100.0)))
    )


# Separators of a joined municipality list used by the text fallback filter.
MUNICIPALITY_SEPARATORS = r"\s*[,;|]\s*"


def filter_by_municipality_text(market: DataFrame, chosen: frozenset[str]) -> DataFrame:
    """Fallback municipality filter on the joined ``municipality_names`` text of each project."""
    names = F.split(F.coalesce(F.col("municipality_names"), F.lit("")), MUNICIPALITY_SEPARATORS)
    labels = F.transform(names, lambda n: strip_outer_whitespace(n))
    return market.filter(F.arrays_overlap(labels, F.array(*[F.lit(c) for c in sorted(chosen)])))


def participants_by_role(participants: DataFrame) -> DataFrame:
    """Participants of each project grouped by role, organisations listed by name."""
    order = F.struct(
        F.col("organization_name").isNull().alias("_null"),
        F.col("organization_name").alias("organization_name"),
        F.col("organization_cnpj").alias("organization_cnpj"),
        F.col("organization_key").alias("organization_key"),
    )
    return participants.groupBy("project_id", "role").agg(
        F.count(F.lit(1)).alias("participant_count"),
        F.transform(
            F.array_sort(F.collect_list(order)),
            lambda x: F.struct(x["organization_name"].alias("organization_name"), x["organization_cnpj"].alias("organization_cnpj")),
        ).alias("organizations"),
    )


# Detail sections of one project -> (warehouse relation, deterministic order).
DETAIL_SECTIONS = {
    "header": ("project_detail_current", ["project_id"]),
    "investments": ("project_investment_current", ["funding_source_name"]),
    "locations": ("project_location_current", ["row_type", "municipality_name", "geometry_id", "pin_name"]),
    "axis_types": ("project_axis_type_current", ["position"]),
    "participants": ("project_participant_current", ["role", "organization_name", "organization_key"]),
    "ppas": ("project_ppa_current", ["position"]),
    "restriction_areas": ("project_restriction_area_current", ["position"]),
    "photo_indicators": ("project_photo_indicator_current", ["position"]),
    "contracts": ("contract_current", ["contract_source_id", "source_record_hash"]),
    "commitments": ("commitment_current", ["emission_date", "commitment_number", "source_record_hash"]),
    "commitment_totals": ("project_commitment_totals_current", ["project_id"]),
    "executions": ("execution_current", ["execution_id", "source_record_hash"]),
    "status_history": ("project_status_history_current", ["event_date", "semantic_key"]),
    "feasibility_studies": ("feasibility_study_current", ["study_type", "study_specification", "source_record_hash"]),
    "coverage": ("project_coverage_current", ["section_name"]),
}


def project_detail_sections(w, project_id: str) -> dict[str, DataFrame]:
    """Every detail section of one current project, each its own filtered plan (no cross-fact join)."""
    return {
        section: getattr(w, relation).filter(F.col("project_id") == project_id).orderBy(
            *[F.col(c).asc_nulls_last() for c in order]
        )
        for section, (relation, order) in DETAIL_SECTIONS.items()
    }


NOT_INFORMED_BY_SOURCE = "Não informado pela fonte"


def location_rows(locations: DataFrame) -> DataFrame:
    """Location rows labelled for display: type, municipality with state, and coordinates when both exist."""
    name = blank_to_null(strip_outer_whitespace(F.col("municipality_name")))
    uf = blank_to_null(strip_outer_whitespace(F.col("uf")))
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return locations.select(
        "project_id",
        F.when(name.isNotNull(), F.lit("Município")).otherwise(F.lit("Ponto de referência")).alias("location_type"),
        F.when(name.isNull(), F.lit(NOT_INFORMED_BY_SOURCE))
        .when(uf.isNull(), name)
        .otherwise(F.concat(name, F.lit(" — "), uf))
        .alias("municipality_label"),
        F.when(
            both, F.concat(F.col("latitude").cast("string"), F.lit(", "), F.col("longitude").cast("string"))
        ).otherwise(F.lit(NOT_INFORMED_BY_SOURCE)).alias("coordinates"),
        "pin_name",
        "geometry_id",
    )


def joined_unique_values(df: DataFrame, group: list[str], value: str, order: list[str]) -> DataFrame:
    """Distinct non-blank values per group joined with ``, `` in first-seen order, else not informed.

    Groups are small (one project's rows); the first-seen position comes from
    a window over the group and the join from one ordered ``collect_list``.
    """
    text = blank_to_null(strip_outer_whitespace(F.col(value).cast("string")))
    w = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    seq = df.select(*group, text.alias("_v"), F.row_number().over(w).alias("_seq")).filter(F.col("_v").isNotNull())
    firsts = seq.groupBy(*group, "_v").agg(F.min("_seq").alias("_seq"))
    return firsts.groupBy(*group).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_seq", "_v"))), lambda x: x["_v"]), ", ").alias(value)
    )


def search_projects(market: DataFrame, pattern: str) -> DataFrame:
    """Current projects whose name matches a case-insensitive ``LIKE`` pattern."""
    return market.filter(F.col("project_name").ilike(pattern))


def unique_contract_lookup(contracts: DataFrame) -> DataFrame:
    """Project id for each contract id carried by exactly one current contract row."""
    return (
        contracts.filter(F.col("contract_source_id").isNotNull())
        .groupBy("contract_source_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("project_id").alias("project_id"))
        .filter(F.col("n") == 1)
        .select("contract_source_id", "project_id")
    )
