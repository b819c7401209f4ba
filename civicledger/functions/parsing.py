"""Parsing JSON text that repeats a member name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATED_MEMBERS = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the VARIANT of the JSON in column ``text`` (null where it is no JSON).

    Of a repeated member the last one counts, as in most JSON readers; by default Spark takes such a text for no
    JSON at all.  Spark reads that choice from the session when it analyses the plan, so it is set only for that moment.
    """
    conf = df.sparkSession.conf
    before = conf.get(REPEATED_MEMBERS, None)
    conf.set(REPEATED_MEMBERS, "true")
    try:
        return df.withColumn(name, F.try_parse_json(text))
    finally:
        if before is None:
            conf.unset(REPEATED_MEMBERS)
        else:
            conf.set(REPEATED_MEMBERS, before)
