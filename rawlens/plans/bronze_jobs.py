"""Named jobs over the stored bronze catalogue table.

Each job takes a session and the folder holding the stored tables
(``title_bronze.parquet``, ``rating_codes.parquet``) and returns a lazy
DataFrame. Where plain SQL can state the same answer, a constant ending in
``_SQL`` holds it, written for DuckDB over views named like the tables; the
test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rawlens.operators import cleaning, dependencies, imputation, profiling, representatives, similarity, sketches
from rawlens.plans import curation
from rawlens.plans.report import profile
from rawlens.schema import BRONZE_COLUMNS, BRONZE_TEXT_COLUMNS
from rawlens.sources.parquet import bronze, rating_codes

PADDING_CHECKED = ["title", "director", "country", "listed_in"]
CRITICAL_COLUMNS = ["show_id", "title", "type", "release_year"]
PATTERN_COLUMNS = ["show_id", "type", "date_added", "release_year", "rating", "duration"]
SHOW_ID_FORM = r"^s[0-9]+\z"

# Column lists written for SQL: "cast" is a keyword and must be quoted.
_SQL_COLUMNS = ", ".join(f'"{c}"' for c in BRONZE_COLUMNS)


def _q(c: str) -> str:
    return f'"{c}"'


# --- the core profile of a raw table --------------------------------------------

def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows stored in the bronze table."""
    return profiling.row_count(bronze(spark, base_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM title_bronze"


def schema_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns and types of the bronze table in order, from its schema."""
    return profiling.describe_schema(spark, bronze(spark, base_dir))


SCHEMA_DESCRIBE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS ordinal_position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'title_bronze'
"""


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row, unchanged."""
    return bronze(spark, base_dir)


TABLE_SCAN_SQL = "SELECT * FROM title_bronze"


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """show_id values on more than one row (the primary-key check)."""
    return profiling.duplicate_keys(bronze(spark, base_dir), ["show_id"])


DUPLICATE_KEYS_SQL = "SELECT show_id, count(*) AS n FROM title_bronze GROUP BY show_id HAVING count(*) > 1"


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows equal in all twelve columns, once per distinct row, with the copy count."""
    return profiling.duplicate_rows(bronze(spark, base_dir))


DUPLICATE_ROWS_SQL = f"SELECT {_SQL_COLUMNS}, count(*) AS n FROM title_bronze GROUP BY ALL HAVING count(*) > 1"


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs in the four critical columns."""
    return profiling.null_counts(bronze(spark, base_dir), CRITICAL_COLUMNS)


NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS {c}_null" for c in CRITICAL_COLUMNS
) + " FROM title_bronze"


def _percent_sql(part: str, total: str = "count(*)") -> str:
    return f"CASE WHEN {total} = 0 THEN NULL ELSE CAST(({part} * 20000 + {total}) // (2 * {total}) AS DOUBLE) / 100 END"


def null_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL countries and their exact share of all rows, in percent."""
    return profiling.null_percent(bronze(spark, base_dir), "country")


NULL_PERCENT_SQL = (
    "SELECT count(*) FILTER (WHERE country IS NULL) AS country_null, "
    + _percent_sql("count(*) FILTER (WHERE country IS NULL)")
    + " AS country_null_percent FROM title_bronze"
)


def _value_counts_sql(c: str) -> str:
    return f"SELECT {_q(c)}, count(*) AS n FROM title_bronze GROUP BY {_q(c)} ORDER BY n DESC, {_q(c)} ASC NULLS LAST"


def value_counts_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each type value, most frequent first."""
    return profiling.value_counts(bronze(spark, base_dir), "type")


def value_counts_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each rating value, exposing stray values."""
    return profiling.value_counts(bronze(spark, base_dir), "rating")


def value_counts_listed_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each whole genre list (not split)."""
    return profiling.value_counts(bronze(spark, base_dir), "listed_in")


def value_counts_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each raw duration text."""
    return profiling.value_counts(bronze(spark, base_dir), "duration")


def value_counts_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each whole country list (not split)."""
    return profiling.value_counts(bronze(spark, base_dir), "country")


def value_counts_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each release year."""
    return profiling.value_counts(bronze(spark, base_dir), "release_year")


VALUE_COUNTS_TYPE_SQL = _value_counts_sql("type")
VALUE_COUNTS_RATING_SQL = _value_counts_sql("rating")
VALUE_COUNTS_LISTED_IN_SQL = _value_counts_sql("listed_in")
VALUE_COUNTS_DURATION_SQL = _value_counts_sql("duration")
VALUE_COUNTS_COUNTRY_SQL = _value_counts_sql("country")
VALUE_COUNTS_RELEASE_YEAR_SQL = _value_counts_sql("release_year")


def column_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty date_added values, as stored, to eyeball the date format."""
    return profiling.preview(bronze(spark, base_dir), ["date_added"], 20)


def _untrimmed_sql(columns: list[str]) -> str:
    cond = " OR ".join(f"{_q(c)} <> trim({_q(c)}, ' ')" for c in columns)
    return f"SELECT * FROM title_bronze WHERE {cond}"


def untrimmed_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows whose title starts or ends with a space."""
    return profiling.untrimmed_rows(bronze(spark, base_dir), ["title"])


def untrimmed_director(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows whose director starts or ends with a space."""
    return profiling.untrimmed_rows(bronze(spark, base_dir), ["director"])


def untrimmed_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows whose country starts or ends with a space."""
    return profiling.untrimmed_rows(bronze(spark, base_dir), ["country"])


def untrimmed_listed_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows whose genre list starts or ends with a space."""
    return profiling.untrimmed_rows(bronze(spark, base_dir), ["listed_in"])


def untrimmed_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows padded in any of the four checked columns, in one pass."""
    return profiling.untrimmed_rows(bronze(spark, base_dir), PADDING_CHECKED)


UNTRIMMED_TITLE_SQL = _untrimmed_sql(["title"])
UNTRIMMED_DIRECTOR_SQL = _untrimmed_sql(["director"])
UNTRIMMED_COUNTRY_SQL = _untrimmed_sql(["country"])
UNTRIMMED_LISTED_IN_SQL = _untrimmed_sql(["listed_in"])
UNTRIMMED_ANY_SQL = _untrimmed_sql(PADDING_CHECKED)


def profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten pass/fail checks of the bronze profile."""
    return profile(bronze(spark, base_dir))


PROFILE_REPORT_SQL = " UNION ALL ".join(
    [
        "SELECT 'duplicate_keys' AS check_name, 'show_id' AS column_name, count(*) AS violations, count(*) = 0 AS passed "
        "FROM (SELECT show_id FROM title_bronze GROUP BY show_id HAVING count(*) > 1)",
        "SELECT 'duplicate_rows', '*', count(*), count(*) = 0 "
        f"FROM (SELECT {_SQL_COLUMNS} FROM title_bronze GROUP BY ALL HAVING count(*) > 1)",
    ]
    + [
        f"SELECT 'null_values', '{c}', count(*) FILTER (WHERE {_q(c)} IS NULL), "
        f"count(*) FILTER (WHERE {_q(c)} IS NULL) = 0 FROM title_bronze"
        for c in CRITICAL_COLUMNS
    ]
    + [
        f"SELECT 'untrimmed_text', '{c}', count(*) FILTER (WHERE {_q(c)} <> trim({_q(c)}, ' ')), "
        f"count(*) FILTER (WHERE {_q(c)} <> trim({_q(c)}, ' ')) = 0 FROM title_bronze"
        for c in PADDING_CHECKED
    ]
)


# --- wider profiling ----------------------------------------------------------

def padding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading, trailing and any padding per text column, one scan."""
    return profiling.padding_counts(bronze(spark, base_dir), BRONZE_TEXT_COLUMNS)


PADDING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} LIKE ' %') AS leading, "
    f"count(*) FILTER (WHERE {_q(c)} LIKE '% ') AS trailing, "
    f"count(*) FILTER (WHERE {_q(c)} <> trim({_q(c)}, ' ')) AS untrimmed FROM title_bronze"
    for c in BRONZE_TEXT_COLUMNS
)


def null_counts_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count and exact NULL percentage of every column, one scan."""
    return profiling.null_counts_all(bronze(spark, base_dir))


NULL_COUNTS_ALL_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal_position, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS null_count, "
    f"{_percent_sql(f'count(*) FILTER (WHERE {_q(c)} IS NULL)')} AS null_percent FROM title_bronze"
    for i, c in enumerate(BRONZE_COLUMNS)
)


def value_counts_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency tables of all twelve columns as one long table."""
    return profiling.value_counts_all(bronze(spark, base_dir), BRONZE_COLUMNS)


VALUE_COUNTS_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({_q(c)} AS VARCHAR) AS value, count(*) AS n FROM title_bronze GROUP BY {_q(c)}"
    for c in BRONZE_COLUMNS
)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled, missing, empty, distinct, padded and length range per text column."""
    return profiling.column_profile(bronze(spark, base_dir), BRONZE_TEXT_COLUMNS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_q(c)}) AS non_null, count(*) - count({_q(c)}) AS nulls, "
    f"count(*) FILTER (WHERE {_q(c)} = '') AS empty, count(DISTINCT {_q(c)}) AS distinct_values, "
    f"count(*) FILTER (WHERE {_q(c)} <> trim({_q(c)}, ' ')) AS untrimmed, "
    f"CAST(min(length({_q(c)})) AS INTEGER) AS min_length, CAST(max(length({_q(c)})) AS INTEGER) AS max_length "
    "FROM title_bronze"
    for c in BRONZE_TEXT_COLUMNS
)


def value_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text shapes (letters as 'a', digits as '9') of the coded columns."""
    return profiling.value_patterns(bronze(spark, base_dir), PATTERN_COLUMNS)


VALUE_PATTERNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"regexp_replace(regexp_replace(CAST({_q(c)} AS VARCHAR), '\\p{{L}}', 'a', 'g'), '[0-9]', '9', 'g') AS pattern, "
    f"count(*) AS n FROM title_bronze GROUP BY 2"
    for c in PATTERN_COLUMNS
)


def malformed_show_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose show_id is not a lower-case 's' followed by digits."""
    return profiling.malformed_keys(bronze(spark, base_dir), "show_id", SHOW_ID_FORM, ["show_id", "title"])


MALFORMED_SHOW_IDS_SQL = (
    "SELECT show_id, title FROM title_bronze WHERE show_id IS NOT NULL AND NOT regexp_full_match(show_id, 's[0-9]+')"
)


def duplicate_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row whose show_id repeats, with the size of its group."""
    return profiling.duplicate_key_rows(bronze(spark, base_dir), ["show_id"])


DUPLICATE_KEY_ROWS_SQL = (
    f"SELECT {', '.join('t.' + _q(c) for c in BRONZE_COLUMNS)}, d.n FROM title_bronze t JOIN "
    "(SELECT show_id, count(*) AS n FROM title_bronze GROUP BY show_id HAVING count(*) > 1) d "
    "ON t.show_id IS NOT DISTINCT FROM d.show_id"
)


def conflicting_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """show_ids stored with more than one distinct row."""
    return profiling.conflicting_duplicates(bronze(spark, base_dir), "show_id")


CONFLICTING_DUPLICATES_SQL = (
    'SELECT show_id, sum(c) AS "rows", count(*) AS versions FROM '
    f"(SELECT {_SQL_COLUMNS}, count(*) AS c FROM title_bronze WHERE show_id IS NOT NULL GROUP BY ALL) "
    "GROUP BY show_id HAVING count(*) >= 2"
)


# --- cleaning -------------------------------------------------------------------

_MONTHS_SQL = "['january','february','march','april','may','june','july','august','september','october','november','december']"
_DATE_RE_SQL = "(?i)^(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$"
_ADDED_DATE_SQL = (
    f"CASE WHEN regexp_matches(trim(date_added, ' '), '{_DATE_RE_SQL}') THEN try(make_date("
    f"CAST(regexp_extract(trim(date_added, ' '), '{_DATE_RE_SQL}', 3) AS BIGINT), "
    f"list_position({_MONTHS_SQL}, lower(regexp_extract(trim(date_added, ' '), '{_DATE_RE_SQL}', 1))), "
    f"CAST(regexp_extract(trim(date_added, ' '), '{_DATE_RE_SQL}', 2) AS BIGINT))) END"
)
_DURATION_RE_SQL = "(?i)^([0-9]+) (min|seasons?)$"
_DURATION_UNIT_SQL = (
    f"CASE WHEN regexp_matches(trim(duration, ' '), '{_DURATION_RE_SQL}') THEN CASE WHEN "
    f"lower(regexp_extract(trim(duration, ' '), '{_DURATION_RE_SQL}', 2)) = 'min' THEN 'min' ELSE 'season' END END"
)
_DURATION_VALUE_SQL = (
    f"CASE WHEN regexp_matches(trim(duration, ' '), '{_DURATION_RE_SQL}') THEN "
    f"TRY_CAST(regexp_extract(trim(duration, ' '), '{_DURATION_RE_SQL}', 1) AS BIGINT) END"
)


def _pieces_sql(c: str) -> str:
    return f"list_filter(list_transform(string_split({_q(c)}, ','), lambda x: trim(x, ' ')), lambda x: x <> '')"


def rating_misplaced_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose rating holds a duration such as '84 min'."""
    return cleaning.misplaced_durations(bronze(spark, base_dir))


RATING_MISPLACED_DURATIONS_SQL = (
    "SELECT show_id, title, type, rating, duration FROM title_bronze "
    "WHERE regexp_matches(trim(rating, ' '), '(?i)^[0-9]+ min$')"
)


def rating_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's rating mapped to its standard code, board, minimum age and audience."""
    return cleaning.standardize_ratings(bronze(spark, base_dir), rating_codes(spark, base_dir))


RATING_STANDARDIZE_SQL = (
    "SELECT b.show_id, b.rating, c.standard_rating, c.board, CAST(c.min_age AS INTEGER) AS min_age, c.audience "
    "FROM title_bronze b LEFT JOIN rating_codes c ON lower(trim(b.rating, ' ')) = lower(trim(c.rating, ' '))"
)


def date_added_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """date_added converted to a date; NULL where it does not parse."""
    return cleaning.parse_added_dates(bronze(spark, base_dir))


DATE_ADDED_PARSE_SQL = f"SELECT show_id, date_added, {_ADDED_DATE_SQL} AS added_date FROM title_bronze"


def duration_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """duration split into a number and a unit (min or season)."""
    return cleaning.split_durations(bronze(spark, base_dir))


DURATION_SPLIT_SQL = (
    f"SELECT show_id, duration, {_DURATION_VALUE_SQL} AS duration_value, {_DURATION_UNIT_SQL} AS duration_unit "
    "FROM title_bronze"
)


def country_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed country of each row, with its position."""
    return cleaning.explode_list(bronze(spark, base_dir), "country", "country")


COUNTRY_EXPLODE_SQL = (
    "SELECT show_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS country "
    f"FROM (SELECT show_id, {_pieces_sql('country')} AS l FROM title_bronze WHERE country IS NOT NULL)"
)


def country_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per individual country after splitting the lists."""
    return cleaning.list_counts(bronze(spark, base_dir), "country", "country")


COUNTRY_COUNTS_SQL = (
    "SELECT country, count(*) AS titles FROM "
    f"(SELECT unnest(list_distinct({_pieces_sql('country')})) AS country FROM title_bronze) GROUP BY country"
)


def genre_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed genre of each row, with its position."""
    return cleaning.explode_list(bronze(spark, base_dir), "listed_in", "genre")


GENRE_EXPLODE_SQL = (
    "SELECT show_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS genre "
    f"FROM (SELECT show_id, {_pieces_sql('listed_in')} AS l FROM title_bronze WHERE listed_in IS NOT NULL)"
)


def genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per individual genre after splitting the lists."""
    return cleaning.list_counts(bronze(spark, base_dir), "listed_in", "genre")


GENRE_COUNTS_SQL = (
    "SELECT genre, count(*) AS titles FROM "
    f"(SELECT unnest(list_distinct({_pieces_sql('listed_in')})) AS genre FROM title_bronze) GROUP BY genre"
)


def type_duration_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films measured in seasons and shows measured in minutes."""
    return cleaning.type_duration_mismatches(bronze(spark, base_dir))


TYPE_DURATION_MISMATCH_SQL = (
    f"SELECT show_id, type, duration, u AS duration_unit FROM (SELECT *, {_DURATION_UNIT_SQL} AS u FROM title_bronze) "
    "WHERE (type = 'Movie' AND u = 'season') OR (type = 'TV Show' AND u = 'min')"
)


def release_after_added(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows released after the year they were added."""
    return cleaning.released_after_added(bronze(spark, base_dir))


RELEASE_AFTER_ADDED_SQL = (
    "SELECT show_id, release_year, date_added, release_year - year(d) AS years_ahead "
    f"FROM (SELECT *, {_ADDED_DATE_SQL} AS d FROM title_bronze) WHERE release_year > year(d)"
)


def silver_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned catalogue: typed dates, split durations and lists, standard ratings, one row per title."""
    return cleaning.silver_titles(bronze(spark, base_dir), rating_codes(spark, base_dir))


def bronze_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that fail a check of the profile, with their reasons; they and the passing rows are stored apart."""
    return curation.quarantine_rows(bronze(spark, base_dir))


def title_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per title, merged from all its rows and show_ids, with gaps filled."""
    return curation.merge_titles(bronze(spark, base_dir))


# --- estimates --------------------------------------------------------------------

TOP_VALUE_COLUMNS = ["type", "rating", "duration", "country", "listed_in", "director"]
QUANTILE_POINTS = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of every column from mergeable sketches."""
    return sketches.distinct_estimates(bronze(spark, base_dir), BRONZE_COLUMNS)


def approx_top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent values of the coded columns (at least 0.75% of rows)."""
    return sketches.heavy_values(bronze(spark, base_dir), TOP_VALUE_COLUMNS)


def approx_release_year_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of release_year from one pass."""
    return sketches.quantiles(bronze(spark, base_dir), "release_year", QUANTILE_POINTS)


def approx_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and surplus exact copies, counted by fingerprint."""
    return sketches.surplus_copies(bronze(spark, base_dir))


# --- keys and dependencies ---------------------------------------------------------

def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every pair of columns, how many rows keep one from determining the other."""
    return dependencies.column_dependencies(bronze(spark, base_dir), BRONZE_COLUMNS)


COLUMN_DEPENDENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS determinant, '{b}' AS dependent, CAST(coalesce(sum(n - m), 0) AS BIGINT) AS violations, coalesce(sum(n - m), 0) = 0 AS holds "
    f"FROM (SELECT sum(k) AS n, max(k) AS m FROM (SELECT {_q(a)} AS a, {_q(b)} AS b, count(*) AS k FROM title_bronze GROUP BY ALL) GROUP BY a)"
    for a in BRONZE_COLUMNS for b in BRONZE_COLUMNS if a != b
)


def unique_column_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies a row: the keys to choose from."""
    return dependencies.unique_column_sets(bronze(spark, base_dir), BRONZE_COLUMNS)


# --- duplicates across keys -------------------------------------------------------

def near_duplicate_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of show_ids whose synopses are nearly the same text (Jaccard >= 0.8)."""
    return similarity.near_duplicate_pairs(bronze(spark, base_dir))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """A representative for every show_id whose synopsis nearly equals others'."""
    return representatives.near_duplicate_groups(bronze(spark, base_dir))


def title_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of show_ids linked by shared normalised titles, transitively."""
    return similarity.title_clusters(bronze(spark, base_dir))


def rating_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted standard rating for rows whose rating is missing or not a rating code."""
    return imputation.impute_ratings(bronze(spark, base_dir), rating_codes(spark, base_dir))
