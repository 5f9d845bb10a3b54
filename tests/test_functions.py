import unicodedata


from quayside.functions import digits_only, id_state, is_day_month_year, normalize_text, parse_id, width_length


def test_parse_id_accepts_only_bigint_digit_text(spark):
    cases = [
        ("30000087675", 30000087675),
        ("  30000087675\t", 30000087675),
        ("0030000087675", 30000087675),
        ("0", 0),
        ("0000000000000000000", 0),
        ("9223372036854775807", 9223372036854775807),
        ("09223372036854775807", None),  # 20 characters
        ("9223372036854775808", None),
        ("30000087675.0", None),
        ("30,000,129,857", None),
        ("3.0E10", None),
        ("N/A", None),
        ("", None),
        ("   ", None),
        ("-5", None),
        ("+5", None),
        ("#REF!", None),
        ("٣٤", None),  # Arabic-Indic digits are not ASCII digits
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r["v"] for r in df.select(parse_id("t").alias("v")).collect()]
    assert got == [want for _, want in cases]


def test_id_state_splits_null_valid_invalid(spark):
    df = spark.createDataFrame([(None,), ("12",), ("x",)], "t string")
    assert [r[0] for r in df.select(id_state("t")).collect()] == ["null", "valid", "invalid"]


def test_normalize_text_matches_python_rule(spark):
    values = [
        "Café", unicodedata.normalize("NFD", "Café"), "  Straße  ", "STRASSE", "a \t\n b", "ÅNGSTRÖM", "東京 ", "", "   ", None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(normalize_text("t")).collect()]
    want = [None if v is None else " ".join(unicodedata.normalize("NFC", v).split()).casefold() for v in values]
    assert got == want
    assert got[0] == got[1]
    assert got[2] == got[3]


def test_width_length_counts_code_points_and_drops_trailing_spaces(spark):
    values = ["abc  ", "  abc", "é" * 3, unicodedata.normalize("NFD", "é"), "😀x", "a \t", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(width_length("t")).collect()]
    assert got == [3, 5, 3, 2, 2, 3, None]


def test_digits_and_dates(spark):
    df = spark.createDataFrame(
        [("04 1234-5678", "05/01/2026"), ("+61 (0)4", "31/02/2026"), (None, "5/1/2026"), ("x", "2026-01-05"), ("1", "29/02/2024")],
        "p string, d string",
    )
    rows = df.select(digits_only("p").alias("p"), is_day_month_year("d").alias("d")).collect()
    assert [r["p"] for r in rows] == ["0412345678", "6104", None, "", "1"]
    assert [r["d"] for r in rows] == [True, False, False, False, True]
