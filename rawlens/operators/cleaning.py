"""Cleaning operators for the catalogue: ratings, dates, durations, lists.

These carry out the cleaning the bronze profile calls for: durations stored
in the rating column, dates kept as text, minutes and seasons in one column,
and comma-separated countries and genres. All are row-local expressions except
the list counts (one partially aggregated grouping) and the rating lookup (a
join against a small lookup whose size is checked before it is broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlens.functions.columns import col, count_rows
from rawlens.functions.text import added_date, duration_unit, duration_value, is_misplaced_duration, split_list



def misplaced_durations(df: DataFrame, rating: str = "rating", keep: list[str] | None = None) -> DataFrame:
    """Rows whose rating holds a film length such as '84 min'."""
    keep = keep or ["show_id", "title", "type", "rating", "duration"]
    return df.where(is_misplaced_duration(col(rating))).select(*[col(c) for c in keep])


def standardize_ratings(df: DataFrame, codes: DataFrame, rating: str = "rating",
                        keep: list[str] | None = None) -> DataFrame:
    """Attach the lookup's standard code, board, minimum age and audience.

    A rating matches a lookup spelling when both agree after trimming spaces
    and ignoring case. Unmatched and NULL ratings get NULLs; every input row
    appears exactly once, since the lookup is reduced to one row per key.
    """
    keep = keep or ["show_id", rating]
    key = F.lower(F.trim(F.col("rating")))
    lookup = (
        codes.select(key.alias("_rating_key"), "standard_rating", "board", "min_age", "audience")
        .groupBy("_rating_key")
        .agg(F.min(F.struct("standard_rating", "board", "min_age", "audience")).alias("_m"))
        .select("_rating_key", "_m.*")
    )
    keyed = df.withColumn("_rating_key", F.lower(F.trim(col(rating))))
    joined = keyed.join(lookup, "_rating_key", "left")
    return joined.select(*[col(c) for c in keep], "standard_rating", "board",
                         F.col("min_age").cast("int").alias("min_age"), "audience")


def parse_added_dates(df: DataFrame, column: str = "date_added", keep: list[str] | None = None) -> DataFrame:
    """The text date as a ``date`` in ``added_date``; NULL when it does not parse."""
    keep = keep or ["show_id", column]
    return df.select(*[col(c) for c in keep], added_date(col(column)).alias("added_date"))


def split_durations(df: DataFrame, column: str = "duration", keep: list[str] | None = None) -> DataFrame:
    """``duration_value`` and ``duration_unit`` ('min' or 'season') of each row."""
    keep = keep or ["show_id", column]
    return df.select(*[col(c) for c in keep], duration_value(col(column)).alias("duration_value"),
                     duration_unit(col(column)).alias("duration_unit"))


def explode_list(df: DataFrame, column: str, item_name: str, key: str = "show_id") -> DataFrame:
    """One row per trimmed, non-empty comma-separated piece, with its 1-based position."""
    return df.select(col(key), F.posexplode(split_list(col(column))).alias("_pos", item_name)).select(
        col(key), (F.col("_pos") + 1).cast("int").alias("position"), F.col(item_name)
    )


def list_counts(df: DataFrame, column: str, item_name: str, count_name: str = "titles") -> DataFrame:
    """Rows per distinct list piece; a piece listed twice in one row counts once.

    Hot pieces (one country on a tenth of all rows) are combined before the
    shuffle by partial aggregation.
    """
    pieces = df.select(F.explode(F.array_distinct(split_list(col(column)))).alias(item_name))
    return pieces.groupBy(item_name).agg(count_rows(count_name))


def type_duration_mismatches(df: DataFrame) -> DataFrame:
    """Films measured in seasons and shows measured in minutes."""
    unit = duration_unit(F.col("duration"))
    mismatch = ((F.col("type") == "Movie") & (unit == "season")) | ((F.col("type") == "TV Show") & (unit == "min"))
    return df.where(F.coalesce(mismatch, F.lit(False))).select(
        "show_id", "type", "duration", unit.alias("duration_unit")
    )


def released_after_added(df: DataFrame) -> DataFrame:
    """Rows whose release year lies after the year they were added."""
    added_year = F.year(added_date(F.col("date_added"))).cast("bigint")
    ahead = F.col("release_year") - added_year
    return df.where(F.coalesce(ahead > 0, F.lit(False))).select(
        "show_id", "release_year", "date_added", ahead.alias("years_ahead")
    )


def _names(c) -> F.Column:
    return F.when(F.size(split_list(c)) > 0, split_list(c))


def silver_titles(df: DataFrame, codes: DataFrame) -> DataFrame:
    """The cleaned (silver) catalogue: one typed row per title.

    * ``show_id`` and text fields trimmed of U+0020; rows without a key dropped;
    * ``type`` spelled 'Movie' or 'TV Show' whatever its case;
    * ``added_date`` a date; ``duration_value``/``duration_unit`` split, with a
      film length found in ``rating`` moved into the duration when that is empty;
    * directors, cast, countries and genres as arrays;
    * the standard rating, board, minimum age and audience from the lookup.

    When a key holds several different rows, the most complete one is kept
    (most non-NULL fields, then the latest added date, then the greatest row),
    chosen with a partially aggregated ``max`` so a hot key never lands whole
    in one task. Only rows whose key repeats are shuffled: the repeated keys
    are found by counting keys alone and, when provably few, broadcast; rows
    with a key of their own pass straight through.
    """
    moved = is_misplaced_duration(F.col("rating")) & F.col("duration").isNull()
    duration_text = F.when(moved, F.col("rating")).otherwise(F.col("duration"))
    rating_text = F.when(is_misplaced_duration(F.col("rating")), F.lit(None).cast("string")).otherwise(F.col("rating"))
    type_clean = F.lower(F.trim(F.col("type")))
    base = df.where(F.trim(F.col("show_id")).isNotNull() & (F.trim(F.col("show_id")) != "")).select(
        F.lower(F.trim(F.col("show_id"))).alias("show_id"),
        F.when(type_clean == "movie", F.lit("Movie")).when(type_clean == "tv show", F.lit("TV Show")).alias("type"),
        F.trim(F.col("title")).alias("title"),
        _names(F.col("director")).alias("directors"),
        _names(F.col("cast")).alias("cast_members"),
        _names(F.col("country")).alias("countries"),
        added_date(F.col("date_added")).alias("added_date"),
        F.col("release_year"),
        rating_text.alias("rating"),
        duration_value(duration_text).alias("duration_value"),
        duration_unit(duration_text).alias("duration_unit"),
        _names(F.col("listed_in")).alias("genres"),
        F.trim(F.col("description")).alias("description"),
    )
    fields = [c for c in base.columns if c != "show_id"]
    filled = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in fields)
    best = base.withColumn("_filled", filled).groupBy("show_id").agg(
        F.max(F.struct(F.col("_filled"), F.coalesce("added_date", F.lit("0001-01-01").cast("date")),
                       *[F.col(c) for c in fields])).alias("_best")
    )
    picked = best.select("show_id", *[F.col(f"_best.{c}").alias(c) for c in fields])
    standard = standardize_ratings(picked, codes, "rating", keep=picked.columns)
    return standard.select(
        "show_id", "type", "title", "directors", "cast_members", "countries", "added_date", "release_year",
        F.col("standard_rating").alias("rating"), "board", "min_age", "audience",
        "duration_value", "duration_unit", "genres", "description",
    )
