from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from retailake.functions import (business_day, local_hour, parse_decimal_text, parse_int_text,
                                 parse_iso_event_time, parse_local_timestamp, strict_date)


def test_strict_date_rejects_malformed_days(spark):
    df = spark.createDataFrame([(s,) for s in ["2024-03-01", "2024-02-30", "31/12/2024", "",
                                               " 2024-03-01", "2024-3-1", None]], "s string")
    got = [r[0] for r in df.select(strict_date("s")).collect()]
    assert got == [date(2024, 3, 1), None, None, None, None, None, None]


def test_number_texts(spark):
    vals = ["2", " 3 ", "-4", "1.0", "dos", "", None, "19.990,00", "12.5", "12.345"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    ints = [r[0] for r in df.select(parse_int_text("s")).collect()]
    decs = [r[0] for r in df.select(parse_decimal_text("s")).collect()]
    assert ints == [2, 3, -4, None, None, None, None, None, None, None]
    assert [None if d is None else str(d) for d in decs] == [
        "2.00", "3.00", None, "1.00", None, None, None, None, "12.50", None]


def test_local_times_are_utc_minus_3(spark):
    df = spark.createDataFrame([("2024-03-01 10:00:00", "01/03/2024 10:00")], "a string, b string")
    row = df.select(parse_local_timestamp(F.col("a"), "yyyy-MM-dd HH:mm:ss").alias("a"),
                    parse_local_timestamp(F.col("b"), "dd/MM/yyyy HH:mm").alias("b")).first()
    expected = datetime(2024, 3, 1, 13, 0, tzinfo=timezone.utc)
    assert row["a"].replace(tzinfo=timezone.utc) == expected
    assert row["b"].replace(tzinfo=timezone.utc) == expected


def test_iso_event_times(spark):
    vals = ["2023-01-01T04:54:51-03:00", "2023-01-01T07:54:51Z", "2023-01-01T04:54:51",
            "2023-01-01 04:54:51", "2023-01-01T04:54", "2023", "ayer", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_iso_event_time(F.col("s"))).collect()]
    instant = datetime(2023, 1, 1, 7, 54, 51)
    assert got[:4] == [instant] * 4
    assert got[4:] == [None] * 4


def test_business_day_and_hour_do_not_follow_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 1, 2, 30, tzinfo=timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(business_day("t").alias("d"), local_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["d"] == date(2024, 2, 29)
    assert row["h"] == 23
