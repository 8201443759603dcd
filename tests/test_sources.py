"""Round trips through CSV files, stored tables and the JDBC option handling."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rawlens.sources import jdbc
from rawlens.sources.csv_files import load_csv, read_csv
from rawlens.sources.csv_text import DEFAULT_NULL_TOKENS
from rawlens.sources.parquet import bronze
from rawlens.sources.tables import read_table, replace_table


def _scratch(spark):
    return tempfile.mkdtemp(prefix="sources-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_csv_round_trip(spark, sf001):
    df = bronze(spark, sf001)
    out = os.path.join(_scratch(spark), "titles_csv")
    (df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("nullValue", "N/A").csv(out))
    back = load_csv(spark, out)
    assert back.columns == df.columns
    assert dict(back.dtypes)["release_year"] == "bigint"
    expected = df.select(*[F.when(~F.col(c).cast("string").isin(DEFAULT_NULL_TOKENS), F.col(c)).alias(c)
                           for c in df.columns])
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, expected.collect()))


def test_csv_reader_traps(spark):
    folder = _scratch(spark)
    path = os.path.join(folder, "t.csv")
    # Made-up file: byte-order mark, CRLF, a blank line, doubled quotes, a quoted line break, padding.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('﻿a,b,c\r\n"x ""q"", y"," multi\nline ",NA\r\n\r\n1,007,\r\n')
    rows = load_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [('x "q", y', " multi\nline ", None), ("1", "007", None)]
    ragged = os.path.join(folder, "ragged.csv")
    with open(ragged, "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,2,3\n")
    with pytest.raises(Exception):
        read_csv(spark, ragged).collect()


def test_replace_changes_rows_and_schema(spark, sf0001):
    root = os.path.join(_scratch(spark), "target")
    replace_table(spark.range(3).selectExpr("id AS other", "'x' AS text"), "replace_probe", root)
    assert read_table(spark, "replace_probe").columns == ["other", "text"]
    df = bronze(spark, sf0001)
    replace_table(df, "replace_probe", root)
    back = read_table(spark, "replace_probe")
    assert back.dtypes == df.dtypes
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
    # The table may be replaced from itself: the new version goes to a new folder.
    replace_table(read_table(spark, "replace_probe").where("show_id IS NOT NULL"), "replace_probe", root)
    assert read_table(spark, "replace_probe").where("show_id IS NULL").count() == 0


def test_failed_replace_keeps_the_old_table(spark):
    root = os.path.join(_scratch(spark), "keep")
    replace_table(spark.range(5).toDF("id"), "keep_probe", root)
    failing = spark.range(5).select(F.expr("assert_true(id < 0)").alias("x"))
    with pytest.raises(Exception):
        replace_table(failing, "keep_probe", root)
    assert read_table(spark, "keep_probe").count() == 5


def test_jdbc_credentials_stay_out_of_the_url():
    # Host, user and password are made up for the test.
    url = jdbc.connection_url("db.example", 5432, "catalog")
    assert url == "jdbc:postgresql://db.example:5432/catalog"
    props = jdbc.connection_properties("loader", "secret", driver="org.postgresql.Driver")
    assert props["user"] == "loader" and "secret" not in url
    with pytest.raises(ValueError):
        jdbc.replace_jdbc(None, url + "?user=a&password=b", "t", props)


def test_ingest_csv_files_replaces_and_fails_before_touching(spark, sf0001):
    from rawlens.plans.ingest import ingest_csv_files

    folder = _scratch(spark)
    good = os.path.join(folder, "good")
    (bronze(spark, sf0001).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(good))
    shape = ingest_csv_files(spark, good, "csv_probe", os.path.join(folder, "table")).collect()
    assert [tuple(r) for r in shape] == [(bronze(spark, sf0001).count(), 12)]
    assert dict(read_table(spark, "csv_probe").dtypes)["release_year"] == "bigint"
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        ingest_csv_files(spark, bad, "csv_probe", os.path.join(folder, "table"))
    assert read_table(spark, "csv_probe").count() == bronze(spark, sf0001).count()


def test_managed_table_is_replaced_and_its_data_kept(spark):
    spark.range(2).write.mode("overwrite").saveAsTable("managed_probe")
    replace_table(spark.table("managed_probe").selectExpr("id + 5 AS other"), "managed_probe", os.path.join(_scratch(spark), "m"))
    assert sorted(r.other for r in read_table(spark, "managed_probe").collect()) == [5, 6]
    aside = [t.name for t in spark.catalog.listTables() if t.name.startswith("managed_probe_replaced_")]
    assert [spark.table(name).count() for name in aside] == [2]


def test_failed_creation_leaves_the_old_table(spark, monkeypatch):
    root = os.path.join(_scratch(spark), "f")
    replace_table(spark.range(4), "failing_probe", root)

    def fail(*args, **kwargs):
        raise OSError("the catalog is away")

    monkeypatch.setattr(type(spark.catalog), "createTable", fail)
    with pytest.raises(OSError):
        replace_table(spark.range(1), "failing_probe", root)
    assert read_table(spark, "failing_probe").count() == 4


def test_files_with_another_header_order_are_refused(spark):
    folder = os.path.join(_scratch(spark), "orders")
    os.makedirs(folder)
    for name, text in (("1.csv", "a,b\n1,x\n"), ("2.csv", "b,a\ny,2\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, folder).collect()
