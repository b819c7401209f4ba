"""A grain-aware metric layer over the current relations.

Summing a measure after a one-to-many join counts it once per child row;
counting rows of a child relation counts children, not projects.  This
module keeps, next to each DataFrame, its grain (the columns that identify a
row) and which of its measures are *repeated* (copied from a coarser
parent).  Operations check those facts before any plan is built:

* ``count_distinct`` only counts a declared key column;
* ``sum`` refuses a repeated measure;
* ``join`` of two relations requires the right side to be at the grain of
  the join keys (pre-aggregate it first with ``aggregate``); otherwise the
  left side's measures become repeated in the result, as the right side's do
  where the left side is finer than the keys.

It replaces free-form SQL checking with rules on relation metadata; the
queries themselves remain ordinary DataFrame plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GrainError(ValueError):
    """A metric would double count because of the relation's grain."""


@dataclass(frozen=True)
class Relation:
    name: str
    df: DataFrame
    grain: tuple[str, ...]
    measures: frozenset[str] = field(default_factory=frozenset)
    repeated: frozenset[str] = field(default_factory=frozenset)
    keys: frozenset[str] = field(default_factory=frozenset)

    def __post_init__(self):
        missing = (set(self.grain) | set(self.measures) | set(self.repeated) | set(self.keys)) - set(self.df.columns)
        if missing:
            raise ValueError(f"{self.name}: unknown columns {sorted(missing)}")

    # Metrics ---------------------------------------------------------------
    def count_distinct(self, key: str, alias: str | None = None) -> Column:
        if key not in self.keys and key not in self.grain:
            raise GrainError(f"{self.name}: counts must be distinct counts of a key, not of {key!r}")
        return F.count_distinct(key).alias(alias or f"{key}_count")

    def sum(self, measure: str, alias: str | None = None) -> Column:
        if measure in self.repeated:
            raise GrainError(f"{self.name}: {measure!r} is repeated on every row of its parent; summing it double counts")
        if measure not in self.measures:
            raise GrainError(f"{self.name}: {measure!r} is not a declared measure")
        return F.sum(measure).alias(alias or measure)

    # Shape changes ---------------------------------------------------------
    def aggregate(self, by: list[str], *metrics: Column, name: str | None = None) -> "Relation":
        """Reduce to one row per ``by``; the results are plain (non-repeated) measures."""
        df = self.df.groupBy(*by).agg(*metrics)
        new = [c for c in df.columns if c not in by]
        return Relation(name or f"{self.name}_by_{'_'.join(by)}", df, tuple(by), frozenset(new), frozenset(), frozenset(self.keys & set(by)))

    def join(self, other: "Relation", on: list[str], how: str = "inner") -> "Relation":
        """Join; measures of either side repeat, and can't be summed any more, where the other side is finer than ``on``."""
        fans_out = not set(other.grain) <= set(on)
        df = self.df.join(other.df, on, how)
        repeated = set(self.repeated) | set(other.repeated)
        measures = set(self.measures) | set(other.measures)
        if fans_out:
            repeated |= set(self.measures)
            grain = tuple(dict.fromkeys(self.grain + other.grain))
        else:
            grain = self.grain
        if not set(self.grain) <= set(on):
            repeated |= set(other.measures)
        return Relation(f"{self.name}*{other.name}", df, grain, frozenset(measures - repeated), frozenset(repeated), self.keys | other.keys)

    def semi(self, other: "Relation", on: list[str]) -> "Relation":
        """Keep rows having a match; never changes the grain."""
        return Relation(self.name, self.df.join(other.df.select(*on), on, "left_semi"), self.grain, self.measures, self.repeated, self.keys)


def catalog(w) -> dict[str, Relation]:
    """Relations of the current snapshot with their grain, keys and measures."""
    project_key = frozenset({"project_id"})
    return {
        "market": Relation(
            "market_overview_current", w.market_overview_current, ("project_id",),
            frozenset({"planned_investment_amount"}), keys=project_key,
        ),
        "locations": Relation(
            "project_location_current",
            w.project_location_current.withColumn("_row", F.monotonically_increasing_id()),
            ("_row",),
            repeated=frozenset({"planned_investment_amount"}),
            keys=frozenset({"project_id", "municipality_name", "ibge_code"}),
        ),
        "investments": Relation(
            "project_investment_current", w.project_investment_current, ("project_id", "funding_source_name"),
            frozenset({"planned_investment_amount", "record_count"}), keys=project_key,
        ),
        "contracts": Relation(
            "contract_current", w.contract_current, ("ingestion_id", "source_record_hash"),
            frozenset({"global_value", "accumulated_value", "used_value", "included_value"}),
            keys=frozenset({"project_id", "contract_source_id", "supplier_key"}),
        ),
        "commitments": Relation(
            "commitment_current", w.commitment_current, ("ingestion_id", "source_record_hash"),
            frozenset({"committed", "to_settle", "settled", "paid"}), keys=project_key,
        ),
        "executions": Relation(
            "execution_current", w.execution_current, ("ingestion_id", "source_record_hash"),
            frozenset({"percentage", "source_record_count"}), keys=frozenset({"project_id", "execution_id"}),
        ),
        "participants": Relation(
            "project_participant_current", w.project_participant_current, ("project_id", "role", "organization_key"),
            frozenset({"source_count"}), keys=frozenset({"project_id", "organization_key"}),
        ),
        "status_history": Relation(
            "project_status_history_current", w.project_status_history_current, ("semantic_key",),
            frozenset({"source_event_count"}), keys=frozenset({"project_id", "semantic_key"}),
        ),
        "coverage": Relation(
            "project_coverage_current", w.project_coverage_current, ("project_id", "section_name"),
            frozenset({"source_record_count", "display_record_count"}), keys=project_key,
        ),
    }
