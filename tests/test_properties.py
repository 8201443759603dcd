"""Properties that must hold for any input, checked on generated small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rawlens.operators import profiling

# Short texts built from characters that matter here: spaces, tabs, no-break spaces, commas, letters.
text = st.one_of(st.none(), st.text(alphabet=[" ", "\t", "\xa0", ",", "a", "B", "é"], max_size=5))
tables = st.lists(st.tuples(text, text), min_size=0, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    return spark.createDataFrame(rows, "a string, b string")


@SETTINGS
@given(rows=tables)
def test_frequencies_sum_to_row_count(spark, rows):
    df = _df(spark, rows)
    counts = profiling.value_counts_all(df).collect()
    for c in ("a", "b"):
        assert sum(r["n"] for r in counts if r["column_name"] == c) == len(rows)
        nulls = sum(r["n"] for r in counts if r["column_name"] == c and r["value"] is None)
        assert nulls == sum(1 for r in rows if r[0 if c == "a" else 1] is None)


@SETTINGS
@given(rows=tables)
def test_trimmed_input_has_no_padding(spark, rows):
    df = _df(spark, rows).select(F.trim("a").alias("a"), F.trim("b").alias("b"))
    assert profiling.untrimmed_rows(df, ["a", "b"]).count() == 0
    assert all(r["untrimmed"] == 0 for r in profiling.padding_counts(df).collect())


@SETTINGS
@given(rows=tables, parts=st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    df = _df(spark, rows)
    moved = df.repartition(parts)
    for fn in (lambda d: profiling.duplicate_rows(d), lambda d: profiling.column_profile(d),
               lambda d: profiling.duplicate_keys(d, ["a"])):
        assert sorted(map(repr, fn(df).collect())) == sorted(map(repr, fn(moved).collect()))
