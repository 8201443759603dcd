"""Change jobs (newest versions, upsert, load audit, history, drift) against plain Python."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rawlens.plans import drop_jobs as D
from tests import brute


def _utc(v):
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _records(base):
    meta = {f["file_id"]: f for f in brute.files(base)}
    out = []
    for r in brute.nulls(brute.scan(base)):
        vals = list(r[2:])
        vals[7] = brute.as_bigint(vals[7])
        out.append(dict(file_id=r[0], record_no=r[1], exported_at=_utc(meta[r[0]]["exported_at"]), vals=tuple(vals)))
    return out


def _winners(base):
    best = {}
    for rec in _records(base):
        key = rec["vals"][0]
        if key is None:
            continue
        rank = (rec["exported_at"], rec["file_id"], rec["record_no"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, rec)
    return {k: v[1] for k, v in best.items()}


def _bronze_rows(base):
    df = brute.read(base, "title_bronze")
    rows = []
    for t in df.itertuples(index=False):
        vals = [None if brute.is_nan(v) else v for v in t]
        vals[7] = None if vals[7] is None else int(vals[7])
        rows.append(tuple(vals))
    return rows


def test_latest_version(spark, base):
    got = sorted(tuple(_utc(v) for v in r) for r in D.drops_latest_version(spark, base).collect())
    want = sorted(rec["vals"] + (rec["file_id"], rec["record_no"], rec["exported_at"]) for rec in _winners(base).values())
    assert got == want


def test_upsert(spark, base):
    winners = _winners(base)
    kept = [r for r in _bronze_rows(base) if r[0] is None or r[0] not in winners]
    want = Counter(kept + [rec["vals"] for rec in winners.values()])
    got = Counter(tuple(r) for r in D.bronze_upsert(spark, base).collect())
    assert got == want


def test_load_diff(spark, base):
    old = Counter(_bronze_rows(base))
    new = Counter(rec["vals"] for rec in _records(base))
    want = []
    for row in set(old) | set(new):
        a, b = old.get(row, 0), new.get(row, 0)
        if b > a:
            want.append(("added", b - a) + row)
        elif a > b:
            want.append(("removed", a - b) + row)
    got = Counter(tuple(r) for r in D.bronze_load_diff(spark, base).collect())
    assert got == Counter(want)


def test_title_versions(spark, base):
    raw = {}
    meta = {f["file_id"]: f for f in brute.files(base)}
    for r in brute.nulls(brute.scan(base)):
        raw[(r[0], r[1])] = r[2:]
    by_key = defaultdict(list)
    for (fid, no), vals in raw.items():
        if vals[0] is not None:
            by_key[vals[0]].append(((_utc(meta[fid]["exported_at"]), fid, no), vals))
    want = []
    for key, recs in by_key.items():
        recs.sort(key=lambda x: x[0])
        starts = [recs[0]] + [cur for prev, cur in zip(recs, recs[1:]) if cur[1][1:] != prev[1][1:]]
        for i, (rank, _) in enumerate(starts):
            valid_to = starts[i + 1][0][0] if i + 1 < len(starts) else None
            want.append((key, i + 1, rank[1], rank[2], rank[0], valid_to))
    got = sorted((tuple(_utc(v) for v in r) for r in D.title_versions(spark, base).collect()),
                 key=lambda t: (t[0], t[1]))
    assert got == sorted(want, key=lambda t: (t[0], t[1]))


def test_change_summary(spark, base):
    stored = {r[0] for r in _bronze_rows(base) if r[0] is not None}
    counts = defaultdict(lambda: [0, 0, 0])
    for r in brute.nulls(brute.scan(base)):
        c = counts[r[0]]
        key = r[2]
        c[2 if key is None else (0 if key in stored else 1)] += 1
    want = sorted((fid, *c) for fid, c in counts.items())
    assert sorted(tuple(r) for r in D.drop_change_summary(spark, base).collect()) == want


def test_profile_drift(spark, base):
    bronze = _bronze_rows(base)
    drops = [r[2:] for r in brute.nulls(brute.scan(base))]
    want = []
    for i, c in enumerate(brute.BRONZE):
        b = brute.percent(sum(r[i] is None for r in bronze), len(bronze))
        d = brute.percent(sum(r[i] is None for r in drops), len(drops))
        want.append((c, b, d, None if b is None or d is None else round(d - b, 2)))
    got = sorted(tuple(r) for r in D.profile_drift(spark, base).collect())
    assert got == sorted(want)


def test_ingest_stores_typed_records(spark, base):
    shape = D.bronze_ingest(spark, base).collect()
    assert [tuple(r) for r in shape] == [(len(brute.scan(base)), 12)]
    stored = spark.table(D.BRONZE_TABLE)
    assert stored.columns == brute.BRONZE
    assert dict(stored.dtypes)["release_year"] == "bigint"
    assert Counter(tuple(r) for r in stored.collect()) == Counter(rec["vals"] for rec in _records(base))
    again = D.bronze_ingest(spark, base).collect()
    assert again == shape


def test_versions_of_a_key_spanning_partitions(spark):
    from rawlens.operators import changes
    from rawlens.schema import BRONZE_COLUMNS

    # Made-up records: one key delivered 400 times, alternating between two
    # contents in runs, plus a few other keys, split over 7 sort partitions.
    t0 = datetime.datetime(2026, 1, 1)
    rows = []
    for i in range(400):
        title = "A" if (i // 3) % 2 == 0 else "B"
        rows.append(("s1", i // 10, i % 10 + 1, t0 + datetime.timedelta(hours=i // 10), title))
    rows += [("s0", 1, 1, t0, "X"), ("s2", 1, 2, t0, "Y"), ("s2", 2, 1, t0 + datetime.timedelta(days=1), "Y")]
    schema = "show_id string, file_id bigint, record_no bigint, exported_at timestamp, title string"
    df = spark.createDataFrame(rows, schema)
    for c in BRONZE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("bigint" if c == "release_year" else "string"))
    got = sorted(tuple(r) for r in changes.version_history(df, partitions=7).collect())
    want = []
    by_key = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0], r[3], r[1], r[2])):
        by_key[r[0]].append(r)
    for k, recs in by_key.items():
        starts = [recs[0]] + [b for a, b in zip(recs, recs[1:]) if a[4] != b[4]]
        for i, s in enumerate(starts):
            want.append((k, i + 1, s[1], s[2], s[3], starts[i + 1][3] if i + 1 < len(starts) else None))
    assert got == sorted(want)


def test_ingest_then_profile_equals_profile_of_loaded_records(spark, base):
    from rawlens.plans.report import profile
    got = sorted(tuple(r) for r in D.ingest_then_profile(spark, base).collect())
    rows = [rec["vals"] for rec in _records(base)]
    loaded = spark.createDataFrame(rows, ", ".join(f"`{c}` {'bigint' if c == 'release_year' else 'string'}"
                                                   for c in brute.BRONZE))
    want = sorted(tuple(r) for r in profile(loaded).collect())
    assert got == want


def test_profile_before_loading_equals_profile_after(spark, base):
    before = sorted(tuple(r) for r in D.drops_profile_report(spark, base).collect())
    after = sorted(tuple(r) for r in D.ingest_then_profile(spark, base).collect())
    assert before == after
