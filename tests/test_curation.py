"""Quarantine, merged titles, encoding checks and profile history, against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from rawlens.operators.drops import encoding_faults
from rawlens.plans import bronze_jobs, curation, drop_jobs, history
from rawlens.plans.report import profile
from rawlens.sources.parquet import bronze
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows_of(base: str) -> list[tuple]:
    return [tuple(None if brute.is_nan(v) else v for v in row) for row in brute.read(base, "title_bronze").itertuples(index=False)]


def test_quarantine_splits_the_table(spark, base):
    rows, key = Counter(rows_of(base)), defaultdict(set)
    for row in rows:
        key[row[0]].add(row)
    expected, column = Counter(), brute.BRONZE.index
    for row, n in rows.items():
        labels = ["duplicate_keys/show_id"] * (len(key[row[0]]) > 1)
        labels += [f"null_values/{c}" for c in ("show_id", "title", "type", "release_year") if row[column(c)] is None]
        labels += [f"untrimmed_text/{c}" for c in ("title", "director", "country", "listed_in")
                   if row[column(c)] is not None and row[column(c)] != row[column(c)].strip(" ")]
        expected[row, tuple(sorted(labels))] += bool(labels)
        expected[row, tuple(sorted([*labels, "duplicate_rows/*"]))] += n - 1
    failing = bronze_jobs.bronze_quarantine(spark, base)
    assert Counter((tuple(r)[:-1], tuple(r.failed_checks)) for r in failing.collect()) == +expected
    passing = spark.table(curation.PASSING_TABLE)
    assert passing.unionByName(failing.drop("failed_checks")).exceptAll(bronze(spark, base)).isEmpty()
    assert passing.count() + failing.count() == sum(rows.values())
    assert all(r.passed for r in profile(passing).collect())


def test_rows_are_repeated(spark):
    rows = spark.createDataFrame([("a", 0), ("b", 1), ("c", 25_001), ("d", 10_000)], "k string, n int")
    assert {r.k: r["count"] for r in curation.repeat_rows(rows, F.col("n")).groupBy("k").count().collect()} == {"b": 1, "c": 25_001, "d": 10_000}


def test_merged_titles(spark, base):
    rows = [row for row in rows_of(base) if row[0] is not None]
    clusters = {r.show_id: r.cluster_id for r in bronze_jobs.title_duplicate_clusters(spark, base).collect()}
    own = defaultdict(list)
    for row in rows:
        own[clusters.get(row[0], row[0])].append(row)
    merged = bronze_jobs.title_master(spark, base).collect()
    assert len(merged) == len(own) and sum(r.merged_rows for r in merged) == len(rows)
    for record in merged:
        parts = own[record.show_id]
        assert record.show_id == min(part[0] for part in parts) and record.merged_ids == len({part[0] for part in parts})
        for i, name in enumerate(brute.BRONZE[1:], 1):
            held = {part[i] for part in parts} - {None}
            assert record[name] in held if held else record[name] is None
    named = {r.show_id: r.surviving_id for r in spark.table(curation.TITLE_MAP_TABLE).collect()}
    assert named == {row[0]: clusters.get(row[0], row[0]) for row in rows}
    assert spark.table(curation.KEYLESS_TABLE).count() == len(rows_of(base)) - len(rows)


def styles(content: bytes) -> tuple[bool, int, int, int]:
    try:
        content.decode("utf-8")
        valid = True
    except UnicodeDecodeError:
        valid = False
    crlf = content.count(b"\r\n")
    return valid, crlf, content.count(b"\n") - crlf, content.count(b"\r") - crlf


def test_encoding_of_delivered_files(spark, base):
    files = brute.read(base, "title_drop_bytes")
    expected = {(f.file_id, f.path, *styles(f.content)) for f in files.itertuples()}
    assert {tuple(r) for r in drop_jobs.drop_encoding_check(spark, base).collect()} == {
        r for r in expected if not r[2] or sum(n > 0 for n in r[3:]) > 1}


def test_encoding_of_broken_bytes(spark):
    # Made-up fragments: each kind of ill-formed UTF-8, and line ends of all styles.
    pieces = [b"", b"a\n", b"\xef\xbb\xbfa", b"\xc0\xaf", b"\xe0\x80\xaf", b"\xed\xa0\x80\xed\xb0\x80", b"\xf4\x90\x80\x80", b"\xf4\x8f\xbf\xbf", b"\xe2\x82",
              b"\x80", b"\xf8\x88\x80\x80\x80", "�\U0001f600".encode(), "a\r\n".encode("utf-16"), b"a\r\nb\n", b"\r\r\n\n", b"\r\r", b"\n\r", b"caf\xe9\r\n"]
    files = [(i, "", bytearray(a + b)) for i, (a, b) in enumerate((a, b) for a in pieces for b in pieces)]
    found = {r.file_id: tuple(r)[2:] for r in encoding_faults(spark.createDataFrame(files, "file_id long, path string, content binary")).collect()}
    expected = {i: styles(bytes(content)) for i, _, content in files}
    assert found == {i: s for i, s in expected.items() if not s[0] or sum(n > 0 for n in s[1:]) > 1}


def test_profile_history(spark, base):
    days = defaultdict(list)
    for file, received in zip(brute.files(base), brute.read(base, "title_drops").received_at):
        if not file["bad"]:
            for record in file["data"]:
                row = dict(zip(file["header"], record))
                days[received.date()].append({c: None if row.get(c) in brute.TOKENS else row.get(c) for c in brute.BRONZE})
    found = {(r.load_date, r.column_name): tuple(r)[2:] for r in drop_jobs.profile_history(spark, base).collect()}
    seen, totals = defaultdict(set), Counter()
    assert len(found) == 12 * len(days)
    for day in sorted(days):
        for c in brute.BRONZE:
            values = [row[c] for row in days[day]]
            nulls = values.count(None)
            totals[c, "records"] += len(values)
            totals[c, "nulls"] += nulls
            seen[c] |= {*values} - {None}
            *counts, distinct = found[day, c]
            assert counts == [len(values), nulls, totals[c, "records"], totals[c, "nulls"]]
            assert abs(distinct - len(seen[c])) <= (0.05 * len(seen[c]) if len(seen[c]) >= 100 else 0)


def test_a_load_stored_again_replaces_its_summary(spark, tmp_path):
    folder = str(tmp_path / "history")
    load = lambda day, values: history.store_summaries(history.summarise_loads(
        spark.createDataFrame([(date(2026, 1, day), v) for v in values], "load_date date, v string"), ["v"]), folder)
    load(2, ["a", "b", None])
    load(1, ["a", "", "c"])
    load(2, ["d"])
    rows = sorted(tuple(r)[2:] for r in history.running_totals(spark, folder).collect())
    assert rows == [(1, 0, 4, 0, 4.0), (3, 0, 3, 0, 3.0)]
