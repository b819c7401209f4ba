"""Typed extraction and normalisation of landed JSON members.

All helpers are plain Column expressions so they stay inside whole-stage
code generation; none of them calls Python per row.

Regular expressions end with ``\\z`` rather than ``$``: in Java ``$`` also
matches before a final line break, which would let ``"2024-01-02\\n"`` through
a date guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label shown by the dashboard for a null or blank value.
NOT_INFORMED = "Não informado"
# Stand-in for null inside hashed keys, so that a null is a value of its own.
MISSING = "∅"

DECIMAL = "decimal(38,6)"

_INT_RE = r"^[+-]?[0-9]+\z"
_DIGITS_RE = r"^[0-9]+\z"
_YEAR_RE = r"^[0-9]{4}\z"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DATETIME_PREFIX_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T"
# Outer white space as Python's str.strip() sees it (ASCII spaces and
# controls, NEL, and every Unicode space separator such as the no-break space).
_OUTER_WS_RE = r"^[\s\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{1c}-\x{1f}\x{85}\p{Z}]+$"


def json_text(v: Column, member: str) -> Column:
    """Text of a JSON member, like ``payload ->> 'member'``.

    Strings come back unquoted, numbers as their exact decimal value,
    objects and arrays as compact JSON; a missing member or JSON null is null.
    """
    return F.try_variant_get(v, f"$.{member}", "string")


def json_integer_text(v: Column, member: str) -> Column:
    """Member text for an integer guard, with JSON numbers judged as they were written.

    VARIANT keeps a number's value, not its spelling: ``7.0`` and ``1e3`` come
    back as integral text.  Written that way they are not integers, so a
    member stored as a decimal or floating-point number yields null here.
    """
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{member}", "variant"))
    return F.when(~(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")) | kind.isNull(), json_text(v, member))


def json_decimal_text(v: Column, member: str) -> Column:
    """Member text for a decimal guard; a number written with an exponent (stored as a float) is null."""
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{member}", "variant"))
    return F.when(~kind.isin("DOUBLE", "FLOAT") | kind.isNull(), json_text(v, member))


def json_array(v: Column, member: str) -> Column:
    """``array<variant>`` when the member is a JSON array, else null."""
    return F.try_variant_get(v, f"$.{member}", "array<variant>")


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def clean_text(c: Column) -> Column:
    """Remove outer spaces (U+0020 only) and turn the empty string into null."""
    return F.nullif(F.trim(c), F.lit(""))


def strip_outer_whitespace(c: Column) -> Column:
    """Remove outer white space of any kind (tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(c, _OUTER_WS_RE, "")


def label(c: Column) -> Column:
    """Dashboard label: text without outer white space, or the not-informed label."""
    return F.coalesce(blank_to_null(strip_outer_whitespace(c)), F.lit(NOT_INFORMED))


def guard_int(text: Column) -> Column:
    """Optional sign and digits within the 32-bit range, else null."""
    return F.when(text.rlike(_INT_RE), text.try_cast("int"))


def guard_bigint(text: Column) -> Column:
    """Optional sign and digits within the 64-bit range, else null."""
    return F.when(text.rlike(_INT_RE), text.try_cast("bigint"))


def guard_unsigned_bigint(text: Column) -> Column:
    """Digits only, as a 64-bit integer, else null."""
    return F.when(text.rlike(_DIGITS_RE), text.try_cast("bigint"))


def guard_year(text: Column) -> Column:
    return F.when(text.rlike(_YEAR_RE), text.try_cast("int"))


def guard_date(text: Column) -> Column:
    """Exactly ``YYYY-MM-DD`` and a real calendar date (``2026-02-31`` is null)."""
    return F.when(text.rlike(_DATE_RE), text.try_cast("date"))


def guard_decimal(text: Column) -> Column:
    """Optional sign, digits, optional dot and digits, as ``decimal(38,6)``."""
    return F.when(text.rlike(_DECIMAL_RE), text.try_cast(DECIMAL))


def guard_local_datetime(text: Column) -> Column:
    """A date-time without zone when the text starts with ``YYYY-MM-DDT``."""
    return F.when(text.rlike(_DATETIME_PREFIX_RE), text.try_cast("timestamp_ntz"))


def normalize_text(c: Column) -> Column:
    """Lower case, outer spaces trimmed, white-space runs collapsed; empty is null."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(c), r"\s+", " ")), F.lit(""))


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def organization_key(cnpj: Column, name: Column) -> Column:
    """Stable organisation key.

    A 14-digit tax id (after dropping punctuation) identifies the
    organisation; otherwise its normalised name does, and a missing name is
    the null sentinel.  The key is therefore never null.
    """
    digits = digits_only(F.coalesce(cnpj, F.lit("")))
    return F.md5(
        F.when(digits.rlike(r"^[0-9]{14}\z"), F.concat(F.lit("cnpj||"), digits)).otherwise(
            F.concat(F.lit("name||"), F.coalesce(normalize_text(name), F.lit(MISSING)))
        )
    )


def sentinel(c: Column) -> Column:
    """Text of a value with null replaced by the sentinel (for hashing)."""
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def hash_key(*parts: Column) -> Column:
    """md5 over the parts joined with ``||``; pass :func:`sentinel` parts to keep nulls apart."""
    return F.md5(F.concat_ws("||", *parts))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
