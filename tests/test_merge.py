"""Stored merges and histories of delivered files. The files are made up for the test."""

import datetime

from rawlens.plans import merge
from rawlens.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, DROPS_SCHEMA
from rawlens.session import fresh_dir
from rawlens.sources.tables import read_table

HEADER = ",".join(BRONZE_COLUMNS)


def delivered(spark, *files):
    """``(file_id, day of export, [(key, title), ...])`` as files; a title of None breaks the file."""
    rows = []
    for file_id, day, titles in files:
        lines = [f"{key},Movie" if title is None else f"{key},Movie,{title},,,,,2020,PG,90 min,Dramas,x" for key, title in titles]
        moment = datetime.datetime(2026, 1, day)
        known = {"file_id": file_id, "path": f"{file_id}.csv", "exported_at": moment, "received_at": moment,
                 "content": "\n".join([HEADER, *lines])}
        rows.append(tuple(known.get(f.name) for f in DROPS_SCHEMA.fields))
    return spark.createDataFrame(rows, DROPS_SCHEMA)


def titles(df):
    return sorted(((r.show_id or "", r.title) for r in df.collect()))


def test_a_stored_merge_can_be_repeated_and_late_files_lose(spark):
    root = fresh_dir(spark, "merge-test")
    old = [("s1", "Movie", "Old", *[None] * 9), ("s1", "Movie", "Old", *[None] * 9), (None, "Movie", "Keyless", *[None] * 9),
           ("s9", "Movie", "Kept", *[None] * 9), ("s9", "Movie", "Kept", *[None] * 9)]
    first = merge.stage_changes(spark, delivered(spark, (1, 5, [("s1", "New"), ("s2", "Added"), ("", "No key")]), (2, 6, [("s1", "a"), ("s2", None)])))
    assert [r.file_id for r in first.quarantine.collect()] == [2] and titles(first.keyless) == [("", "No key")]
    want = [("", "Keyless"), ("s1", "New"), ("s2", "Added"), ("s9", "Kept"), ("s9", "Kept")]
    assert titles(merge.merge_drops(spark.createDataFrame(old, BRONZE_SCHEMA), first, "merge_probe", root)) == want
    assert titles(merge.merge_drops(read_table(spark, "merge_probe"), first, "merge_probe", root)) == want
    late = merge.stage_changes(spark, delivered(spark, (3, 4, [("s1", "Late"), ("s9", "Updated")])))
    merged = merge.merge_drops(read_table(spark, "merge_probe"), late, "merge_probe", root)
    assert titles(merged) == [("", "Keyless"), ("s1", "New"), ("s2", "Added"), ("s9", "Updated")]
    assert merged.columns == BRONZE_COLUMNS


def test_late_files_enter_the_stored_history_in_export_order(spark):
    root = fresh_dir(spark, "history-test")
    staged = merge.stage_changes(spark, delivered(spark, (1, 5, [("s1", "B")]), (2, 3, [("s1", "A")]), (3, 6, [("s1", "B")])))
    merge.store_history(spark, staged, "history_probe", root)
    got = sorted((r.version, r.file_id, r.valid_to and r.valid_to.day) for r in read_table(spark, "history_probe").collect())
    assert got == [(1, 2, 5), (2, 1, None)]
