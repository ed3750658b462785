"""Column parsers and normalizers on odd values (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tiendalake.functions import columns as C


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int(spark):
    got = _one(spark, C.parse_int, [" 5 ", "+7", "-1", "5.0", "2.0", "N/A", "", None, "99999999999", "\t5", "5\n"])
    assert got == [5, 7, -1, None, None, None, None, None, None, None, None]


def test_parse_decimal(spark):
    got = _one(spark, C.parse_decimal, ["10.50", " 0.5 ", "0,50", "S/ 0.50", "10", ".5", "NaN", None, "1e3"])
    assert got == [10.5, 0.5, None, None, 10.0, 0.5, None, None, None]


def test_parse_iso_date(spark):
    got = _one(spark, C.parse_iso_date, ["2025-06-01", "2025-6-1", "2024-07-05 10:15:00", "2025-01-06T10",
                                         "2024-02-30", "14/11/2024", " 2025-06-01", "2025-06", None])
    d = dt.date
    assert got == [d(2025, 6, 1), d(2025, 6, 1), d(2024, 7, 5), d(2025, 1, 6), None, None, None, None, None]


def test_day_month_parsers(spark):
    assert _one(spark, C.parse_day_month_year, ["02/04/2025", "5/6/2025", "00/00/0000", "31/04/2025"]) == [
        dt.date(2025, 4, 2), None, None, None]
    assert _one(spark, C.parse_day_month_yy, ["31-03-25", "05-06-98", "5-6-25", "2025-03-31"]) == [
        dt.date(2025, 3, 31), dt.date(2098, 6, 5), None, None]


def test_names_and_codes(spark):
    assert _one(spark, C.normalize_name, [" ana maría ", "luis-miguel", "D'ALESSIO", "\tana", None]) == [
        "Ana María", "Luis-miguel", "D'alessio", "\tana", None]
    assert _one(spark, C.normalize_code, [" f000001 ", "\tf1", None]) == ["F000001", "\tF1", None]
    assert _one(spark, C.trim_text, ["  a b  ", "\ta\t"]) == ["a b", "\ta\t"]


def test_customer_code_pieces(spark):
    df = spark.createDataFrame([(v,) for v in ["11-12345", "17-", "18-42-x", "123", "C10-20123456789", None]],
                               "v string")
    cid, doc = C.split_customer_code("v")
    rows = df.select(cid.alias("id"), C.pad_document(doc).alias("doc")).withColumn(
        "tipo", C.classify_document("doc")).collect()
    assert [(r.id, r.doc, r.tipo) for r in rows] == [
        (11, "00012345", "DNI"), (17, "00000000", "DNI"), (18, "00000042", "DNI"),
        (123, None, "NULL"), (None, "20123456789", "RUC20"), (None, None, "NULL")]


def test_status_and_aging(spark):
    assert _one(spark, C.decode_status, [1, 2, 3, 4, 5, 9, 0, None], "int") == [
        "Creado", "En Curso", "Programado", "Cancelado", "Entregado", "No Definido", "No Definido", "No Definido"]
    assert _one(spark, C.aging_bucket, [-15, 0, 3, 4, 7, 8, None], "int") == [
        "0-3 dias", "0-3 dias", "0-3 dias", "4-7 dias", "4-7 dias", "más de 8 dias", None]


def test_cutoff_and_store(spark):
    assert C.cutoff_period(dt.date(2025, 6, 16)) == "202504"
    assert C.cutoff_period(dt.date(2025, 1, 31)) == "202411"
    assert _one(spark, C.store_from_filename, ["Plaza Sur.v2.csv", "Centro.csv", "Sin punto"]) == [
        "Plaza Sur", "Centro", "Sin punto"]
    assert _one(spark, C.base_name, ["landing/detalles/Outlet Río.csv", "x.csv"]) == ["Outlet Río.csv", "x.csv"]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 6, 16, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Lima")
        assert df.select(C.utc_date("t")).first()[0] == dt.date(2025, 6, 16)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(C.utc_date("t")).first()[0] == dt.date(2025, 6, 16)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_scale_settings_grow_with_input():
    from tiendalake.session import scale_settings

    small = scale_settings(10 * 2**20, cores=8)
    big = scale_settings(100 * 2**40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert big["spark.sql.files.maxPartitionBytes"] == "256m"
