"""Streaming jobs over a landing folder: restarts, replays, late files."""

import datetime
import os
import tempfile

from rawlens.schema import BRONZE_COLUMNS, DROPS_SCHEMA
from rawlens.streaming import drops as S

HEADER = ",".join(BRONZE_COLUMNS)


def _file(rows: list[str]) -> str:
    return HEADER + "\n" + "\n".join(rows) + "\n"


def _row(show_id, type_, rating, year="2020", title="T"):
    return f"{show_id},{type_},{title},,,,\"May 1, 2021\",{year},{rating},90 min,Dramas,d"


# Made-up deliveries: file 3 is exported before file 2 but lands after it,
# file 4 is malformed, file 5 re-sends file 1.
FILES = [
    (1, "f1.csv", datetime.datetime(2026, 1, 1, 10), datetime.datetime(2026, 1, 1, 11),
     _file([_row("s1", "Movie", "R"), _row("s2", "TV Show", "TV-MA"), _row("NA", "Movie", "R")])),
    (2, "f2.csv", datetime.datetime(2026, 1, 5, 10), datetime.datetime(2026, 1, 5, 11),
     _file([_row("s1", "Movie", "PG", "2021")])),
    (3, "f3.csv", datetime.datetime(2026, 1, 3, 10), datetime.datetime(2026, 1, 20, 11),
     _file([_row("s1", "Movie", "G", "2019"), _row("s3", "Movie", "NA")])),
    (4, "f4.csv", datetime.datetime(2026, 1, 6, 10), datetime.datetime(2026, 1, 21, 11), HEADER + "\na,b\n"),
    (5, "f5.csv", datetime.datetime(2026, 1, 1, 10), datetime.datetime(2026, 1, 22, 11),
     _file([_row("s1", "Movie", "R"), _row("s2", "TV Show", "TV-MA"), _row("NA", "Movie", "R")])),
]


def _land(spark, landing, rows):
    spark.createDataFrame(rows, DROPS_SCHEMA).write.mode("append").parquet(landing)


def _run(spark, start):
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing = os.path.join(work, "landing")
    for wave in (FILES[:2], FILES[2:4], FILES[4:]):
        _land(spark, landing, wave)
        for q in start(landing, work):
            q.awaitTermination()
    for q in start(landing, work):
        q.awaitTermination()
    return work


def test_ingest_survives_restarts(spark):
    def start(landing, work):
        return S.start_ingest(spark, landing, f"{work}/bronze", f"{work}/bad", f"{work}/cp", max_files_per_trigger=1)

    work = _run(spark, start)
    got = sorted((r["file_id"], r["record_no"], r["show_id"], r["release_year"])
                 for r in S.read_committed(spark, f"{work}/bronze").collect())
    assert got == [(1, 1, "s1", 2020), (1, 2, "s2", 2020), (1, 3, None, 2020), (2, 1, "s1", 2021),
                   (3, 1, "s1", 2019), (3, 2, "s3", 2020), (5, 1, "s1", 2020), (5, 2, "s2", 2020),
                   (5, 3, None, 2020)]
    assert [r["file_id"] for r in S.read_committed(spark, f"{work}/bad").collect()] == [4]


def test_running_counts(spark):
    def start(landing, work):
        return [S.start_rating_counts(spark, landing, f"{work}/ratings", f"{work}/cp", max_files_per_trigger=1)]

    work = _run(spark, start)
    got = {r["rating"]: r["n"] for r in S.latest_counts(spark, f"{work}/ratings", ["rating"]).collect()}
    assert got == {"R": 4, "TV-MA": 2, "PG": 1, "G": 1, None: 1}


def test_daily_counts_keep_late_files(spark):
    def start(landing, work):
        return [S.start_daily_counts(spark, landing, f"{work}/daily", f"{work}/cp", max_files_per_trigger=1)]

    work = _run(spark, start)
    got = sorted((str(r[0]), r[1], r[2]) for r in S.latest_counts(spark, f"{work}/daily", ["export_date", "type"]).collect())
    assert got == [("2026-01-01", "Movie", 4), ("2026-01-01", "TV Show", 2), ("2026-01-03", "Movie", 2),
                   ("2026-01-05", "Movie", 1)]


def test_upsert_late_file_never_overrides_newer(spark):
    def start(landing, work):
        return [S.start_change_log(spark, landing, f"{work}/log", f"{work}/cp", max_files_per_trigger=1)]

    work = _run(spark, start)
    stored = spark.createDataFrame(
        [("s1", "Movie", "Old", None, None, None, None, 1999, "R", None, None, None),
         ("s1", "Movie", "Old", None, None, None, None, 1999, "R", None, None, None),
         (None, "Movie", "Keyless", None, None, None, None, 2000, "R", None, None, None),
         ("s9", "Movie", "Untouched", None, None, None, None, 2000, "R", None, None, None)],
        ", ".join(f"`{c}` {'bigint' if c == 'release_year' else 'string'}" for c in BRONZE_COLUMNS),
    )
    table = S.current_table(stored, S.read_committed(spark, f"{work}/log"))
    got = sorted((r["show_id"] or "", r["title"], r["rating"], r["release_year"]) for r in table.collect())
    assert got == [("", "Keyless", "R", 2000), ("s1", "T", "PG", 2021), ("s2", "T", "TV-MA", 2020),
                   ("s3", "T", None, 2020), ("s9", "Untouched", "R", 2000)]


def test_compaction_writes_the_merged_table(spark):
    def start(landing, work):
        return [S.start_change_log(spark, landing, f"{work}/log", f"{work}/cp", max_files_per_trigger=2)]

    work = _run(spark, start)
    stored = spark.createDataFrame(
        [("s9", "Movie", "Untouched", None, None, None, None, 2000, "R", None, None, None)],
        ", ".join(f"`{c}` {'bigint' if c == 'release_year' else 'string'}" for c in BRONZE_COLUMNS),
    )
    log = S.read_committed(spark, f"{work}/log")
    S.compact(stored, log, "compacted_probe", f"{work}/table")
    got = sorted(r["show_id"] for r in spark.table("compacted_probe").collect())
    assert got == ["s1", "s2", "s3", "s9"]


def test_ingest_of_only_malformed_files_reads_empty(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    _land(spark, f"{work}/landing", [FILES[3]])
    for q in S.start_ingest(spark, f"{work}/landing", f"{work}/bronze", f"{work}/bad", f"{work}/cp"):
        q.awaitTermination()
    assert S.read_committed(spark, f"{work}/bronze", S.RECORD_SCHEMA).count() == 0
    assert [r["file_id"] for r in S.read_committed(spark, f"{work}/bad", S.QUARANTINE_SCHEMA).collect()] == [4]


def test_counts_read_with_schema(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    _land(spark, f"{work}/landing", FILES[:2])
    S.start_daily_counts(spark, f"{work}/landing", f"{work}/daily", f"{work}/cp").awaitTermination()
    got = S.latest_counts(spark, f"{work}/daily", ["export_date", "type"], schema=S.DAILY_COUNTS_SCHEMA)
    assert sorted((str(r[0]), r[1], r[2]) for r in got.collect()) == [
        ("2026-01-01", "Movie", 2), ("2026-01-01", "TV Show", 1), ("2026-01-05", "Movie", 1)]
