"""Scalar rules of the message formats, evaluated by Spark."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamledger.functions import columns as C


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_int32(spark):
    texts = ["19", "+19", "019", "-1", "0", " 19", "19.0", "2147483648", "-2147483648",
             "", "abc", "١٩", None, "99999999999999999999999999999999999999999"]
    got = values(spark, [(t,) for t in texts], "t string", C.parse_int32(F.col("t")))
    assert got == [19, 19, 19, -1, 0, None, None, None, -2147483648, None, None, None, None, None]


def test_equals_ignore_case(spark):
    texts = ["Ukraine", "UKRAINE", "ukraine", "UKRAİNE", "ukraıne", "Ukraine ", "Україна",
             "Poland", "", None, "uKrAiNe"]
    got = values(spark, [(t,) for t in texts], "t string", C.equals_ignore_case(F.col("t"), "ukraine"))
    assert got == [True, True, True, True, True, False, False, False, False, False, True]


def test_equals_ignore_case_folds_through_upper_case(spark):
    # Letters that share an upper case are equal; no length change is allowed.
    pairs = [("ſ", "s", True), ("µ", "μ", True), ("\u212a", "k", True), ("ß", "ß", True),
             ("ß", "ss", False), ("ﬀ", "ff", False), ("ǅ", "ǆ", True), ("İ", "i", True),
             ("ı", "I", True), ("x", "y", False)]
    for text, value, expected in pairs:
        got = values(spark, [(text,)], "t string", C.equals_ignore_case(F.col("t"), value))
        assert got == [expected], (text, value)


def test_strict_base64(spark):
    texts = ["CAE=", "CAE", "", "CAc=", "CA*E=", "CA E=", "C", "CA=", " CAE=", "CAE= ", "CA==", "CA"]
    got = values(spark, [(t,) for t in texts], "t string", C.strict_base64_decode(F.col("t")))
    assert got == [b"\x08\x01", b"\x08\x01", b"", b"\x08\x07", None, None, None, None, None, None,
                   b"\x08", b"\x08"]


def test_base64_line_never_wraps(spark):
    payload = bytes(range(69))
    got = values(spark, [(payload,)], "b binary", C.base64_line(F.col("b")))[0]
    assert "\n" not in got and "\r" not in got and len(got) == 92


def test_iso_millis(spark):
    got = values(spark, [(0,), (1704067207179,), (-1,), (253402300799999,), (253402300800000,),
                         (-62135596800001,)], "n long", C.iso_millis(F.col("n")))
    assert got == ["1970-01-01T00:00:00.000Z", "2024-01-01T00:00:07.179Z",
                   "1969-12-31T23:59:59.999Z", "9999-12-31T23:59:59.999Z", None, None]


def test_utf8_lossy_replaces_each_bad_sequence(spark):
    cases = [b"\xff\xfe", b"a\xe6\x97b", b"\xed\xa0\x80", b"ok\xe2\x82\xac", b""]
    got = values(spark, [(c,) for c in cases], "b binary", C.utf8_lossy(F.col("b")))
    assert got == [c.decode("utf-8", "replace") for c in cases]


def test_hour_windows_are_epoch_aligned(spark):
    import datetime as dt

    ts = [dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc),
          dt.datetime(2024, 1, 1, 10, 59, 59, 999999, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    rows = df.select(C.hour_window_start(F.col("ts")), C.hour_window_end(F.col("ts"))).collect()
    assert {(r[0].hour, r[1].hour) for r in rows} == {(10, 11)}
