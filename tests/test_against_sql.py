"""Every bronze job that plain SQL can state is compared with DuckDB running that SQL."""

import datetime
import decimal
import math
from collections import Counter

import duckdb
import pytest

from rawlens.plans import bronze_jobs as J

CASES = {
    "row_count": (J.row_count, J.ROW_COUNT_SQL),
    "schema_describe": (J.schema_describe, J.SCHEMA_DESCRIBE_SQL),
    "table_scan": (J.table_scan, J.TABLE_SCAN_SQL),
    "duplicate_keys": (J.duplicate_keys, J.DUPLICATE_KEYS_SQL),
    "duplicate_rows": (J.duplicate_rows, J.DUPLICATE_ROWS_SQL),
    "null_counts": (J.null_counts, J.NULL_COUNTS_SQL),
    "null_percent": (J.null_percent, J.NULL_PERCENT_SQL),
    "value_counts_type": (J.value_counts_type, J.VALUE_COUNTS_TYPE_SQL),
    "value_counts_rating": (J.value_counts_rating, J.VALUE_COUNTS_RATING_SQL),
    "value_counts_listed_in": (J.value_counts_listed_in, J.VALUE_COUNTS_LISTED_IN_SQL),
    "value_counts_duration": (J.value_counts_duration, J.VALUE_COUNTS_DURATION_SQL),
    "value_counts_country": (J.value_counts_country, J.VALUE_COUNTS_COUNTRY_SQL),
    "value_counts_release_year": (J.value_counts_release_year, J.VALUE_COUNTS_RELEASE_YEAR_SQL),
    "untrimmed_title": (J.untrimmed_title, J.UNTRIMMED_TITLE_SQL),
    "untrimmed_director": (J.untrimmed_director, J.UNTRIMMED_DIRECTOR_SQL),
    "untrimmed_country": (J.untrimmed_country, J.UNTRIMMED_COUNTRY_SQL),
    "untrimmed_listed_in": (J.untrimmed_listed_in, J.UNTRIMMED_LISTED_IN_SQL),
    "untrimmed_any": (J.untrimmed_any, J.UNTRIMMED_ANY_SQL),
    "profile_report": (J.profile_report, J.PROFILE_REPORT_SQL),
    "padding_counts": (J.padding_counts, J.PADDING_COUNTS_SQL),
    "null_counts_all": (J.null_counts_all, J.NULL_COUNTS_ALL_SQL),
    "value_counts_all": (J.value_counts_all, J.VALUE_COUNTS_ALL_SQL),
    "column_profile": (J.column_profile, J.COLUMN_PROFILE_SQL),
    "value_patterns": (J.value_patterns, J.VALUE_PATTERNS_SQL),
    "malformed_show_ids": (J.malformed_show_ids, J.MALFORMED_SHOW_IDS_SQL),
    "duplicate_key_rows": (J.duplicate_key_rows, J.DUPLICATE_KEY_ROWS_SQL),
    "conflicting_duplicates": (J.conflicting_duplicates, J.CONFLICTING_DUPLICATES_SQL),
    "rating_misplaced_durations": (J.rating_misplaced_durations, J.RATING_MISPLACED_DURATIONS_SQL),
    "rating_standardize": (J.rating_standardize, J.RATING_STANDARDIZE_SQL),
    "date_added_parse": (J.date_added_parse, J.DATE_ADDED_PARSE_SQL),
    "duration_split": (J.duration_split, J.DURATION_SPLIT_SQL),
    "country_explode": (J.country_explode, J.COUNTRY_EXPLODE_SQL),
    "country_counts": (J.country_counts, J.COUNTRY_COUNTS_SQL),
    "genre_explode": (J.genre_explode, J.GENRE_EXPLODE_SQL),
    "genre_counts": (J.genre_counts, J.GENRE_COUNTS_SQL),
    "type_duration_mismatch": (J.type_duration_mismatch, J.TYPE_DURATION_MISMATCH_SQL),
    "release_after_added": (J.release_after_added, J.RELEASE_AFTER_ADDED_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def scale(request):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["title_bronze", "rating_codes"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return base, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, scale, name):
    base, con = scale
    fn, sql = CASES[name]
    got = [tuple(r) for r in fn(spark, base).collect()]
    want = con.execute(sql).fetchall()
    assert _bag(got) == _bag(want)


def test_value_counts_order(spark, sf001):
    rows = J.value_counts_rating(spark, sf001).collect()
    keys = [(-r["n"], r["rating"] is None, r["rating"] or "") for r in rows]
    assert keys == sorted(keys)
