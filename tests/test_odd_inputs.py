"""Unusual but ordinary inputs: stray quotes, empty files, empty strings. All rows are made up."""

import csv
import io

from rawlens.operators.drops import change_summary
from rawlens.operators.sketches import distinct_estimates
from rawlens.sources.csv_text import parse_files


def test_parser_agrees_with_csv_on_stray_quotes_and_empty_files(spark):
    texts = ['a,b\n1,6" pipe\n2,x\n', 'a,b\n5" by 6",y\n"q ""in"" q",z\r\n', "", "﻿", 'a\n"two\nlines"x\n\n3"\n', "a,b\n,\n\"\",\n"]
    files = spark.createDataFrame(list(enumerate(texts)), "file_id int, content string")
    for row in parse_files(files, keep=["file_id"]).collect():
        expected = [r for r in csv.reader(io.StringIO(texts[row.file_id].removeprefix("﻿"), newline="")) if r]
        assert ([row.header, *row.records] if row.header else []) == expected


def test_distinct_estimates_count_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "v string")
    assert distinct_estimates(df).first().distinct_estimate == 3


def test_change_summary_lists_files_without_records(spark):
    files = spark.createDataFrame([(1,), (2,)], "file_id int")
    records = spark.createDataFrame([(1, "s1"), (1, "s9"), (1, None)], "file_id int, show_id string")
    bronze = spark.createDataFrame([("s1",), ("s1",)], "show_id string")
    assert sorted(map(tuple, change_summary(files, records, bronze).collect())) == [(1, 1, 1, 1), (2, 0, 0, 0)]
