"""Column-level helpers shared by every layer (``Column -> Column``)."""

from civicledger.functions.columns import (
    MISSING,
    NOT_INFORMED,
    blank_to_null,
    clean_text,
    digits_only,
    guard_bigint,
    guard_date,
    guard_decimal,
    guard_int,
    guard_local_datetime,
    guard_unsigned_bigint,
    guard_year,
    hash_key,
    json_array,
    json_decimal_text,
    json_integer_text,
    json_text,
    label,
    normalize_text,
    organization_key,
    sentinel,
    strip_outer_whitespace,
    utc_date,
)

__all__ = [
    "MISSING",
    "NOT_INFORMED",
    "blank_to_null",
    "clean_text",
    "digits_only",
    "guard_bigint",
    "guard_date",
    "guard_decimal",
    "guard_int",
    "guard_local_datetime",
    "guard_unsigned_bigint",
    "guard_year",
    "hash_key",
    "json_array",
    "json_decimal_text",
    "json_integer_text",
    "json_text",
    "label",
    "normalize_text",
    "organization_key",
    "sentinel",
    "strip_outer_whitespace",
    "utc_date",
]
