"""Column helpers on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime
import decimal
import hashlib

from pyspark.sql import functions as F

from civicledger.functions import (
    clean_text,
    guard_date,
    guard_decimal,
    guard_int,
    guard_year,
    json_text,
    label,
    normalize_text,
    organization_key,
    utc_date,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_guard_date_rejects_impossible_and_trailing_newline(spark):
    assert one(spark, guard_date, "2024-02-29") == datetime.date(2024, 2, 29)
    assert one(spark, guard_date, "2026-02-31") is None
    assert one(spark, guard_date, "2024-01-02\n") is None
    assert one(spark, guard_date, "02/01/2024") is None
    assert one(spark, guard_date, "2024-01-02T10:00:00") is None


def test_guard_int_range_and_sign(spark):
    assert one(spark, guard_int, "+12") == 12
    assert one(spark, guard_int, "-7") == -7
    assert one(spark, guard_int, "99999999999") is None
    assert one(spark, guard_int, "12.0") is None
    assert one(spark, guard_year, "2019") == 2019
    assert one(spark, guard_year, "19") is None


def test_guard_decimal_exact(spark):
    assert one(spark, guard_decimal, "25164016200.05") == decimal.Decimal("25164016200.050000")
    assert one(spark, guard_decimal, "1.234,56") is None
    assert one(spark, guard_decimal, "n/d") is None
    assert one(spark, guard_decimal, "-3") == decimal.Decimal("-3")


def test_json_numbers_keep_their_digits(spark):
    payload = '{"a": 25164016200.05, "b": "7.10", "c": null, "d": "  x  "}'
    df = spark.createDataFrame([(payload,)], "p string").select(F.parse_json("p").alias("v"))
    row = df.select(
        guard_decimal(json_text(F.col("v"), "a")).alias("a"),
        guard_decimal(json_text(F.col("v"), "b")).alias("b"),
        json_text(F.col("v"), "c").alias("c"),
        clean_text(json_text(F.col("v"), "d")).alias("d"),
        clean_text(json_text(F.col("v"), "missing")).alias("m"),
    ).first()
    assert row["a"] == decimal.Decimal("25164016200.05")
    assert row["b"] == decimal.Decimal("7.1")
    assert row["c"] is None and row["m"] is None
    assert row["d"] == "x"


def test_clean_text_trims_spaces_only(spark):
    assert one(spark, clean_text, "  a b ") == "a b"
    assert one(spark, clean_text, "   ") is None
    assert one(spark, clean_text, " a ") == " a "


def test_label_strips_any_white_space(spark):
    assert one(spark, label, "  Fortaleza \n") == "Fortaleza"
    assert one(spark, label, "  ") == "Não informado"
    assert one(spark, label, None) == "Não informado"


def test_normalize_text(spark):
    assert one(spark, normalize_text, "  Sondagem   GEOTÉCNICA ") == "sondagem geotécnica"
    assert one(spark, normalize_text, "   ") is None


def test_organization_key_prefers_fourteen_digit_cnpj(spark):
    df = spark.createDataFrame(
        [("12.345.678/0001-90", "Anything"), ("123", "  Secretaria   de Obras "), (None, None)], "c string, n string"
    )
    keys = [r["k"] for r in df.select(organization_key(F.col("c"), F.col("n")).alias("k")).collect()]
    assert keys[0] == hashlib.md5(b"cnpj||12345678000190").hexdigest()
    assert keys[1] == hashlib.md5("name||secretaria de obras".encode()).hexdigest()
    assert keys[2] == hashlib.md5("name||∅".encode()).hexdigest()


def test_utc_date_ignores_session_zone(spark):
    ts = datetime.datetime(2026, 8, 22, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Fortaleza")
        assert df.select(utc_date(F.col("t")).alias("d")).first()["d"] == datetime.date(2026, 8, 22)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_numbers_are_judged_as_written(spark):
    from civicledger.functions import json_decimal_text, json_integer_text

    df = spark.createDataFrame([('{"a": 7, "b": 7.0, "c": "7", "d": 1e5, "e": 2.50}',)], "p string").select(
        F.parse_json("p").alias("v")
    )
    row = df.select(
        *[guard_int(json_integer_text(F.col("v"), k)).alias(k) for k in "abc"],
        guard_decimal(json_decimal_text(F.col("v"), "d")).alias("d"),
        guard_decimal(json_decimal_text(F.col("v"), "e")).alias("e"),
    ).first()
    assert (row["a"], row["b"], row["c"]) == (7, None, 7)
    assert row["d"] is None and row["e"] == decimal.Decimal("2.5")
