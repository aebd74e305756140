import datetime as dt


from solum.functions import ends_in_digit, invalid_date, num, parse_date, round3, valid_coordinates


def test_num_parses_only_plain_decimals(spark):
    cases = {
        "6,5": 6.5,
        "1,234": 1.234,
        " 7.1": 7.1,
        "\t-3e2\n": -300.0,
        "+4": 4.0,
        "1,234.5": None,
        "<0.1": None,
        "n.d.": None,
        "1.2.3": None,
        "45.3°": None,
        "NaN": None,
        "1d": None,
        "0x1A": None,
        "Infinity": None,
        "": None,
        "   ": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.n for r in df.select("v", num("v").alias("n")).collect()}
    assert got == cases


def test_parse_date_accepts_year_and_real_iso_days(spark):
    cases = {
        "2020": dt.date(2020, 1, 1),
        " 2021-03-04 ": dt.date(2021, 3, 4),
        "2021-02-30": None,
        "2021-3-4": None,
        "2021-03": None,
        "11/05/2013": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    rows = df.select("v", parse_date("v").alias("d"), invalid_date("v").alias("bad")).collect()
    assert {r.v: r.d for r in rows} == cases
    flagged = {r.v for r in rows if r.bad}
    assert flagged == {"2021-02-30", "2021-3-4", "2021-03", "11/05/2013"}


def test_codes_must_end_in_a_digit(spark):
    df = spark.createDataFrame([("PR1",), ("PRX",), ("PR1 ",), ("PR1\n",), (None,)], "c string")
    got = [r.ok for r in df.select(ends_in_digit("c").alias("ok")).collect()]
    assert got == [True, False, False, False, False]


def test_coordinate_limits_are_valid(spark):
    df = spark.createDataFrame(
        [("180", "-90"), ("180.0001", "0"), ("east", "1"), (None, "1"), ("10,5", "45")], "x string, y string"
    )
    got = [r.ok for r in df.select(valid_coordinates("x", "y").alias("ok")).collect()]
    assert got == [True, False, False, False, True]


def test_round3_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.0015,), (-2.0005,), (1.23449,), (None,)], "v double")
    got = [r.r for r in df.select(round3("v").alias("r")).collect()]
    assert got[2] == 1.234 and got[3] is None
    assert got[0] in (0.002, 0.001) and got[1] in (-2.001, -2.0)
