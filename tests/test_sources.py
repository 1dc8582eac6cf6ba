from pyspark.sql import functions as F

from quarry.sources.files import read_csv_typed, write_csv
from quarry.sources.lines import parse_wide_series


def test_wide_series_good_plus_bad_equals_input(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/weather_lines.parquet")
    good, bad = parse_wide_series(lines, "line", 365)
    assert good.count() + bad.count() == lines.count()
    assert good.filter(F.size("day_values") != 365).count() == 0


def test_wide_series_rules(spark):
    # made-up lines: one good, then a header, a blank, an extra comma, a non-number and a bad year
    ok = "S,TMAX,1990," + ",".join(["1"] * 364 + [""])
    rows = [(ok,), ("station,measurement,year," + ",".join(["d"] * 365),), ("",), (ok + ",",),
            (ok.replace(",1,", ",x,", 1),), ("S,TMAX,19x0," + ",".join(["1"] * 365),)]
    good, bad = parse_wide_series(spark.createDataFrame(rows, "line string"), "line", 365)
    g = good.collect()
    assert len(g) == 1 and g[0]["day_values"][-1] is None and g[0]["year"] == 1990
    assert bad.count() == 5


def test_csv_round_trip_with_quotes_and_blanks(spark, tmp_path):
    # made-up titles with commas, quotes and trailing blanks
    rows = [(1, 'A, "quoted" title  ', "x|y"), (2, None, ""), (3, "Émile (1999)", "(no genres listed)")]
    df = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    path = str(tmp_path / "movies_csv")
    write_csv(df, path)
    good, bad = read_csv_typed(spark, path, df.schema)
    assert bad.count() == 0
    assert sorted(map(tuple, good.collect()), key=str) == sorted(rows, key=str)


def test_csv_types_come_from_all_lines(spark):
    from quarry.plans.weather_lines import checked_csv
    lines = ["station,measurement,year,d001,d002", "A,TMAX,x,1,2", "A,TMAX,2001,1,2.5", "A,TMAX,2002,,3", "A,TMAX,2003,7,.5", "A,TMAX,2004,7",
             "A,TMAX,2005,7,8,", "A,TMAX,2006,7.5,8.5", " ", "B,,2007,-3,"]
    rows = spark.createDataFrame([("f", x) for x in lines], "source_file string, line string")
    found = {r.line: r for r in checked_csv(rows, days=2).collect()}
    assert {k: r.reason for k, r in found.items()} == {
        lines[1]: "type", lines[2]: None, lines[3]: None, lines[4]: None, lines[5]: "width", lines[6]: "width", lines[7]: "type", lines[9]: None}
    assert found[lines[9]][3:] == ("B", None, 2007, [-3.0, None]) and found[lines[5]].day_values is None


def test_numbers_end_where_the_field_ends(spark):
    """A carriage return after a number is not part of it."""
    from quarry.plans.weather_lines import NUMBER, WHOLE
    from quarry.sources.lines import DECIMAL_RE, INTEGER_RE
    df = spark.createDataFrame([("5",), ("5\r",), ("5\n",)], "s string")
    for pattern in (WHOLE, NUMBER, INTEGER_RE, DECIMAL_RE):
        assert [r.s for r in df.filter(df.s.rlike(pattern)).collect()] == ["5"]
