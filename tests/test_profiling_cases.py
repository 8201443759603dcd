"""Small hand-built cases for the profiling operators' exact rules."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlens.operators import cleaning, profiling
from rawlens.plans.report import profile


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_padding_only_counts_plain_spaces(spark):
    rows = [(" a",), ("a ",), ("   ",), ("\ta",), ("a\n",), (" a",), ("",), (None,), ("a b",), ("a",)]
    df = _frame(spark, rows, "title string")
    got = sorted(r["title"] for r in profiling.untrimmed_rows(df, ["title"]).collect())
    assert got == sorted([" a", "a ", "   "])
    counts = profiling.padding_counts(df, ["title"]).collect()[0]
    assert (counts["leading"], counts["trailing"], counts["untrimmed"]) == (2, 2, 3)


@pytest.mark.parametrize("nulls,total,expected", [(201, 20000, 1.01), (29, 20000, 0.15), (1, 32, 3.13), (0, 5, 0.0),
                                                  (1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5)])
def test_percent_rounds_half_away_from_zero(spark, nulls, total, expected):
    rows = [(None,)] * nulls + [("x",)] * (total - nulls)
    df = _frame(spark, rows, "country string")
    got = profiling.null_percent(df, "country").collect()[0]
    assert (got["country_null"], got["country_null_percent"]) == (nulls, expected)


def test_empty_table(spark):
    schema = T.StructType([T.StructField("show_id", T.StringType()), T.StructField("country", T.StringType())])
    df = spark.createDataFrame([], schema)
    assert profiling.null_percent(df, "country").collect()[0][:] == (0, None)
    assert profiling.row_count(df).collect()[0][0] == 0
    assert profiling.duplicate_keys(df, ["show_id"]).count() == 0
    assert profiling.null_counts(df, ["show_id"]).collect()[0][0] == 0
    prof = {r["column_name"]: r for r in profiling.column_profile(df).collect()}
    assert prof["country"]["non_null"] == 0 and prof["country"]["min_length"] is None


def test_null_group_and_tie_order(spark):
    rows = [("b",), ("a",), (None,), ("b",), ("a",), (None,), ("c",)]
    df = _frame(spark, rows, "type string")
    got = [tuple(r) for r in profiling.value_counts(df, "type").collect()]
    assert got == [("a", 2), ("b", 2), (None, 2), ("c", 1)]
    dup = sorted(tuple(r) for r in profiling.duplicate_keys(df, ["type"]).collect() if r[0] is not None)
    assert dup == [("a", 2), ("b", 2)]
    assert profiling.duplicate_keys(df, ["type"]).where(F.col("type").isNull()).count() == 1


def test_odd_column_names(spark):
    df = _frame(spark, [("x", "y", "z", 1), ("x", "y", "z", 1)], "`cast` string, `a.b` string, `a b` string, n int")
    got = profiling.duplicate_rows(df, count_name="copies").collect()
    assert [tuple(r) for r in got] == [("x", "y", "z", 1, 2)]
    assert profiling.value_counts(df, "a.b").collect()[0][0] == "y"
    assert [r[1] for r in profiling.describe_schema(spark, df).collect()] == ["cast", "a.b", "a b", "n"]


def test_whole_row_duplicates_treat_nulls_as_equal(spark):
    rows = [("s1", None, "t"), ("s1", None, "t"), ("s1", "t", None), (None, None, None), (None, None, None)]
    df = _frame(spark, rows, "show_id string, a string, b string")
    got = sorted((tuple(r) for r in profiling.duplicate_rows(df).collect()), key=str)
    assert got == sorted([("s1", None, "t", 2), (None, None, None, 2)], key=str)
    conflicts = [tuple(r) for r in profiling.conflicting_duplicates(df, "show_id").collect()]
    assert conflicts == [("s1", 3, 2)]


def test_profile_report_counts(spark):
    rows = [("s1", "T ", "Movie", 2000), ("s1", "T ", "Movie", 2000), (None, None, None, None), ("s2", " T", "x", 1)]
    df = _frame(spark, rows, "show_id string, title string, type string, release_year bigint")
    got = {(r[0], r[1]): (r[2], r[3]) for r in profile(df, ["show_id"], ["show_id", "title"], ["title"]).collect()}
    assert got == {
        ("duplicate_keys", "show_id"): (1, False),
        ("duplicate_rows", "*"): (1, False),
        ("null_values", "show_id"): (1, False),
        ("null_values", "title"): (1, False),
        ("untrimmed_text", "title"): (2, False),
    }


def test_list_splitting(spark):
    # Made-up catalogue rows: stray comma, repeated piece, padding, NULL.
    rows = [("s1", "United States, India,"), ("s2", " France , France"), ("s3", None), ("s4", ",")]
    df = _frame(spark, rows, "show_id string, country string")
    exploded = sorted(tuple(r) for r in cleaning.explode_list(df, "country", "country").collect())
    assert exploded == [("s1", 1, "United States"), ("s1", 2, "India"), ("s2", 1, "France"), ("s2", 2, "France")]
    counts = sorted(tuple(r) for r in cleaning.list_counts(df, "country", "country").collect())
    assert counts == [("France", 1), ("India", 1), ("United States", 1)]


def test_dates_and_durations(spark):
    rows = [("September 25, 2021",), (" march 5, 2020 ",), ("February 30, 2021",), ("Sept 25, 2021",),
            ("September 25,2021",), (None,), ("February 29, 2020",)]
    df = _frame(spark, rows, "date_added string").withColumn("show_id", F.lit("s"))
    got = [r["added_date"] for r in cleaning.parse_added_dates(df).collect()]
    assert [str(d) if d else None for d in got] == ["2021-09-25", "2020-03-05", None, None, None, None, "2020-02-29"]
    durs = [("90 min",), ("1 Seasons",), ("2 SEASONS",), (" 3 Season ",), ("90min",), ("84 min ",), (None,), ("min",)]
    d = _frame(spark, durs, "duration string").withColumn("show_id", F.lit("s"))
    got = [(r["duration_value"], r["duration_unit"]) for r in cleaning.split_durations(d).collect()]
    assert got == [(90, "min"), (1, "season"), (2, "season"), (3, "season"), (None, None), (84, "min"),
                   (None, None), (None, None)]


def test_rating_lookup_keeps_every_row(spark):
    codes = _frame(spark, [("TV-MA", "TV-MA", "TV", 17, "adults"), ("TVMA", "TV-MA", "TV", 17, "adults")],
                   "rating string, standard_rating string, board string, min_age int, audience string")
    rows = [("s1", "tv-ma "), ("s2", "84 min"), ("s3", None), ("s1", "TVMA")]
    df = _frame(spark, rows, "show_id string, rating string")
    got = sorted((tuple(r) for r in cleaning.standardize_ratings(df, codes).collect()), key=str)
    assert len(got) == 4
    assert ("s1", "tv-ma ", "TV-MA", "TV", 17, "adults") in got
    assert ("s2", "84 min", None, None, None, None) in got


def test_silver_rows(spark):
    codes = _frame(spark, [("PG-13", "PG-13", "MPA", 13, "teens"), ("TV-MA", "TV-MA", "TV", 17, "adults")],
                   "rating string, standard_rating string, board string, min_age int, audience string")
    cols = "show_id string, type string, title string, director string, cast string, country string, " \
           "date_added string, release_year bigint, rating string, duration string, listed_in string, description string"
    # Made-up catalogue rows: a misplaced duration, a repeated key with a less complete copy, no key.
    rows = [
        ("s1", "movie", " Alpha ", "A, B", None, "France,", "May 1, 2021", 2020, "84 min", None, "Dramas", "d"),
        ("S1 ", "Movie", "Alpha", None, None, None, None, 2020, "PG-13", None, None, None),
        ("s2", "TV Show", "Beta", None, "X", "India", "June 2, 2020", 2019, "tv-ma", "2 Seasons", "Kids' TV, Dramas", "e"),
        (None, "Movie", "Gamma", None, None, None, None, 2000, "PG-13", "90 min", None, None),
    ]
    out = {r["show_id"]: r for r in cleaning.silver_titles(_frame(spark, rows, cols), codes).collect()}
    assert sorted(out) == ["s1", "s2"]
    s1, s2 = out["s1"], out["s2"]
    assert (s1["type"], s1["title"], s1["directors"], s1["countries"]) == ("Movie", "Alpha", ["A", "B"], ["France"])
    assert (s1["duration_value"], s1["duration_unit"], s1["rating"]) == (84, "min", None)
    assert (s2["rating"], s2["min_age"], s2["duration_unit"], s2["genres"]) == ("TV-MA", 17, "season", ["Kids' TV", "Dramas"])
    assert str(s2["added_date"]) == "2020-06-02"


def test_patterns_cover_the_whole_value(spark):
    # Made-up values ending in a line break must not pass as well-formed.
    ids = _frame(spark, [("s12",), ("s12\n",), ("S12",), (" s12",)], "show_id string").withColumn("title", F.lit("t"))
    bad = sorted(r["show_id"] for r in profiling.malformed_keys(ids, "show_id", r"^s[0-9]+\z", ["show_id", "title"]).collect())
    assert bad == sorted(["s12\n", "S12", " s12"])
    dates = _frame(spark, [("May 1, 2021\n",), ("May 1, 2021",)], "date_added string").withColumn("show_id", F.lit("s"))
    assert [r["added_date"] is None for r in cleaning.parse_added_dates(dates).collect()] == [True, False]
    rating = _frame(spark, [("84 min\n",), ("84 min",)], "rating string").withColumn("show_id", F.lit("s"))
    assert [r["rating"] for r in cleaning.misplaced_durations(rating, keep=["show_id", "rating"]).collect()] == ["84 min"]


def test_boolean_inference_needs_the_whole_value(spark):
    from rawlens.sources import csv_text
    df = _frame(spark, [("true\n",), ("false",)], "flag string")
    assert csv_text.infer_types(df, ["flag"]).collect()[0]["data_type"] == "string"
