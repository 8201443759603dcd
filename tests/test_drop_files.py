"""Drop-file jobs compared with single-process versions built on Python's csv module."""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rawlens.operators import drops as drop_ops
from rawlens.plans import drop_jobs as D
from rawlens.sources import csv_text
from tests import brute


def _utc(v):
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def base(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_csv_scan(spark, base):
    got = Counter(tuple(r) for r in D.csv_scan(spark, base).collect())
    assert got == Counter(brute.scan(base))


def test_csv_null_tokens(spark, base):
    got = Counter(tuple(r) for r in D.csv_null_tokens(spark, base).collect())
    assert got == Counter(brute.nulls(brute.scan(base)))


def test_csv_infer_types(spark, base):
    got = sorted(tuple(r) for r in D.csv_infer_types(spark, base).collect())
    assert got == brute.infer(brute.nulls(brute.scan(base)))


def test_load_shape(spark, base):
    assert [tuple(r) for r in D.load_shape(spark, base).collect()] == [(len(brute.scan(base)), 12)]


def test_quarantine(spark, base):
    got = sorted(tuple(r) for r in D.drop_quarantine(spark, base).collect())
    want = sorted((f["file_id"], f["path"], len(f["header"]), len(f["bad"]), f["bad"][0]) for f in brute.files(base) if f["bad"])
    assert got == want and want


def test_file_report(spark, base):
    fs = brute.files(base)
    expected_header = brute.BRONZE
    want = []
    for f in fs:
        same = [g for g in fs if g["content"] == f["content"]]
        orig = min(same, key=lambda g: (g["received_at"], g["file_id"]))
        want.append((f["file_id"], len(f["data"]), bool(f["bad"]), f["header"] == expected_header,
                     None if orig["file_id"] == f["file_id"] else orig["file_id"]))
    got = sorted(tuple(r) for r in D.drop_file_report(spark, base).collect())
    assert got == sorted(want)


def test_header_check(spark, base):
    got = sorted((r[0], list(r[1])) for r in D.drop_header_check(spark, base).collect())
    want = sorted((f["file_id"], f["header"]) for f in brute.files(base) if f["header"] != brute.BRONZE)
    assert got == want


def test_late_drops(spark, base):
    fs = brute.files(base)
    want = []
    for f in fs:
        over = [g for g in fs if g["exported_at"] > f["exported_at"] and g["received_at"] < f["received_at"]]
        if over:
            delay = int((f["received_at"] - f["exported_at"]).total_seconds() // 1)
            want.append((f["file_id"], _utc(f["exported_at"]), _utc(f["received_at"]), delay, len(over)))
    got = sorted(tuple(_utc(v) for v in r) for r in D.late_drops(spark, base).collect())
    assert got == sorted(want)


def _sample_files(spark, texts):
    rows = [(i + 1, f"landing/f{i + 1}.csv", datetime.datetime(2026, 1, 1 + i), datetime.datetime(2026, 1, 2 + i), t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id bigint, path string, exported_at timestamp, received_at timestamp, content string")


def test_parser_edge_cases(spark):
    # Made-up files for the test: byte-order mark, CRLF, blank lines, quoted
    # line breaks and commas, doubled quotes, padding, no final line end.
    texts = [
        '﻿a,b,c\r\n1," x, ""y"" ",3\r\n\r\n"multi\r\nline",,"" \r\n',
        'c,a,b\n\n7,8,9\n  padded  ,NA,"None"',
        'a,b,c\n1,2\n',
        'a,b,c\n1,2,3,4\n5,6,7\n',
    ]
    files = _sample_files(spark, texts)
    parsed = csv_text.parse_files(files)
    recs = sorted(tuple(r) for r in csv_text.file_records(parsed, ["a", "b", "c"]).collect())
    assert recs == [
        (1, 1, "1", ' x, "y" ', "3"),
        (1, 2, "multi\r\nline", "", " "),
        (2, 1, "8", "9", "7"),
        (2, 2, "NA", '"None"'[1:-1], "  padded  "),
    ]
    q = sorted(tuple(r) for r in drop_ops.quarantined_files(parsed).collect())
    assert q == [(3, "landing/f3.csv", 3, 1, 1), (4, "landing/f4.csv", 3, 1, 1)]
    normalized = csv_text.normalize_nulls(csv_text.file_records(parsed, ["a", "b", "c"]), ["a", "b", "c"])
    assert sorted(tuple(r) for r in normalized.collect())[1:] == [
        (1, 2, "multi\r\nline", None, " "),
        (2, 1, "8", "9", "7"),
        (2, 2, None, None, "  padded  "),
    ]


def test_type_inference_cases(spark):
    # Each column exercises one inference rule on made-up values.
    rows = [("1", "1.5", "True", "2020-01-02", "1d", "y", None, "007", " 12 ", "inf"),
            ("NA", "2", "false", "2020-01-03", "2f", "n", None, "008", "-3", "1e5")]
    cols = ["i", "d", "b", "date", "suffix", "yn", "empty", "zeros", "spaced", "special"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    df = csv_text.normalize_nulls(df, cols)
    types = {r["column_name"]: r["data_type"] for r in csv_text.infer_types(df, cols).collect()}
    assert types == {"i": "bigint", "d": "double", "b": "boolean", "date": "string", "suffix": "string",
                     "yn": "string", "empty": "string", "zeros": "bigint", "spaced": "bigint", "special": "double"}
    typed = csv_text.apply_types(df, types).collect()
    assert typed[0]["zeros"] == 7 and typed[0]["spaced"] == 12 and typed[1]["special"] == 1e5
    assert typed[0]["b"] is True and typed[1]["i"] is None


def test_parse_runs_once_in_plan(spark, sf001):
    plan = D.csv_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all(regexp_replace(content") == 1


def test_null_markers(spark, base):
    want = Counter()
    for r in brute.scan(base):
        for c, v in zip(brute.BRONZE, r[2:]):
            if v in brute.TOKENS:
                want[(r[0], c, v)] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in D.drop_null_markers(spark, base).collect()}
    assert got == dict(want) and want


def test_parser_matches_python_csv_on_generated_files(spark):
    import csv
    import io
    import random

    rng = random.Random(11)
    # Made-up field values mixing quotes, commas, line breaks, padding and markers.
    pieces = ["a", "B c", '"', '""', ",", "\n", "\r\n", " ", "NA", "é", "x,y", 'say "hi"', ""]
    texts, expected = [], []
    for f in range(12):
        width = rng.randint(1, 5)
        rows = [[f"h{i}" for i in range(width)]]
        rows += [["".join(rng.choice(pieces) for _ in range(rng.randint(0, 3))) for _ in range(width)]
                 for _ in range(rng.randint(0, 8))]
        buf = io.StringIO()
        quoting = csv.QUOTE_ALL if f % 3 == 0 else csv.QUOTE_MINIMAL
        csv.writer(buf, quoting=quoting, lineterminator="\r\n" if f % 2 else "\n").writerows(rows)
        text = buf.getvalue()
        texts.append(("﻿" if f % 4 == 0 else "") + text)
        parsed = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        expected.append(parsed)
    files = _sample_files(spark, texts)
    got = {r["file_id"]: [list(r["header"])] + [list(x) for x in r["records"]]
           for r in csv_text.parse_files(files).collect()}
    for i, want in enumerate(expected):
        assert got[i + 1] == want, i


def test_long_quoted_field_parses(spark):
    import csv
    import io

    # Made-up text: a quoted field of about 400 KB full of doubled quotes, commas and line breaks.
    long_value = 'a "quoted" word, then a line\n' * 15000
    rows = [["a", "b"], ["1", long_value], ["2", "short"]]
    buf = io.StringIO()
    csv.writer(buf).writerows(rows)
    files = _sample_files(spark, [buf.getvalue()])
    got = csv_text.scan_records(files, ["a", "b"]).orderBy("record_no").collect()
    assert [r["a"] for r in got] == ["1", "2"] and got[0]["b"] == long_value


def test_stray_and_unclosed_quotes_follow_the_csv_module(spark):
    # Made-up files of random commas, quotes and line ends; many hold a quote that is never closed.
    draw = random.Random(3)
    texts = ['a,b\n"open,x\n1,2\n'] + ["".join(draw.choices(['"', '"', ",", "\n", "x", " y", "\r\n"], k=draw.randrange(1, 14))) for _ in range(3000)]
    files = spark.createDataFrame(list(enumerate(texts)), "id long, content string")
    for row in files.select("content", csv_text.record_fields(F.col("content")).alias("records")).collect():
        assert row.records == brute.parse(row.content), row.content
