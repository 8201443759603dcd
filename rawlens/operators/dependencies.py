"""How the columns of a table depend on each other: near-dependencies and unique column sets."""

from __future__ import annotations

from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlens.functions.columns import col, count_rows
from rawlens.functions.rows import fingerprint
from rawlens.session import fresh_dir


def column_dependencies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(determinant, dependent, violations, holds)`` for every ordered pair of different columns.

    ``violations`` is the least number of rows to remove so that equal determinants go
    with equal dependents; NULL is a value like any other. Of the rows with one determinant,
    those with its commonest dependent stay. Both directions of a pair come from one count of
    its value pairs. Values travel as 128-bit fingerprints and are counted inside each task first,
    so a value that a third of all rows share costs a task one row.
    """
    columns = columns or df.columns
    pairs = list(combinations(range(len(columns)), 2))
    prints = df.select(*[F.struct(*fingerprint([c])).alias(f"v{i}") for i, c in enumerate(columns)])
    each = F.inline(F.array(*[F.struct(F.lit(n).alias("pair"), F.col(f"v{i}").alias("left"), F.col(f"v{j}").alias("right"))
                              for n, (i, j) in enumerate(pairs)]))
    counts = prints.select(each).groupBy("pair", "left", "right").agg(count_rows())
    ways = [(n, side, columns[a], columns[b]) for n, pair in enumerate(pairs) for side, (a, b) in (("left", pair), ("right", pair[::-1]))]
    both = F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("value")) for side in ("left", "right")]))
    removed = (counts.select("pair", "n", both).groupBy("pair", "side", "value").agg((F.sum("n") - F.max("n")).alias("over"))
               .groupBy("pair", "side").agg(F.sum("over").alias("violations")))
    names = df.sparkSession.createDataFrame(ways, "pair int, side string, determinant string, dependent string")
    violations = F.coalesce("violations", F.lit(0))
    return names.join(removed, ["pair", "side"], "left").select(
        "determinant", "dependent", violations.alias("violations"), (violations == 0).alias("holds"))


def _least_covers(width: int, agreeing: set[int]) -> list[int]:
    """All minimal column sets, as bits, that have a column outside each set in ``agreeing``."""
    covers = [0]
    for agreed in agreeing:
        rest = [c for c in covers if c & ~agreed]
        for cover in covers:
            if not cover & ~agreed:
                wider = [cover | 1 << i for i in range(width) if not agreed >> i & 1]
                rest += [w for w in wider if not any(r & w == r for r in rest)]
        covers = [c for c in set(rest) if not any(o != c and o & c == o for o in rest)]
    return covers


def unique_column_sets(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_names, column_count, null_rows)`` for every minimal set of columns that identifies a distinct row.

    The search goes back and forth between data and sets. From the column sets in which two rows are known to agree
    follow the smallest sets that could still be unique. A job groups rows by some of these, and two rows of each group
    show further columns in which rows agree, until no set is left to try. Rows can only agree in a set if they
    share their values of its rarest column, so only those are grouped. Sets with few such rows come first; a job takes
    further ones only up to the size of the table, since what it finds rules out most of the others.
    Only sets of column names and counts reach the driver. ``null_rows`` counts distinct rows with a NULL in the set.
    """
    columns = columns or df.columns
    if len(columns) > 30:
        raise ValueError("choose up to 30 columns; the number of sets can double with each")
    spark, work = df.sparkSession, fresh_dir(df.sparkSession, "unique-sets")
    width = range(len(columns))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    parts = [F.struct(*fingerprint([c])).alias(f"v{i}") for i, c in enumerate(columns)]
    null_bits = sum((F.when(col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(columns)), F.lit(0)).alias("nulls")
    rows = stored(df.select(*parts, null_bits).distinct(), "rows")
    total = rows.count()
    values = F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.col(f"v{i}.col1").alias("value")) for i in width]))
    shared = stored(rows.select(values).groupBy("place", "value").agg(count_rows()).where("n > 1"), "shared")
    sharing = dict.fromkeys(width, 0) | {r.place: r.rows for r in shared.groupBy("place").agg(F.sum("n").alias("rows")).collect()}
    narrowed: dict[int, DataFrame] = {}

    def rows_sharing(place: int | None) -> DataFrame:
        """The rows whose value in a column occurs again; all rows where that would drop few."""
        if place is None or 2 * sharing[place] > total:
            return rows
        if place not in narrowed:
            again = shared.where(F.col("place") == place).select("value")
            narrowed[place] = stored(rows.join(again, F.col(f"v{place}.col1") == F.col("value"), "left_semi"), f"sharing-{place}")
        return narrowed[place]

    def agreements(sets: list[int], place: int | None) -> DataFrame:
        """``same``: for groups of rows that agree in one of ``sets``, all columns in which two of them agree."""
        nothing = F.struct(F.lit(0).cast("long"), F.lit(0).cast("long"))
        chosen = lambda bits: F.array(nothing, *[F.struct(f"v{i}.col1", f"v{i}.col2") for i in width if bits >> i & 1])
        each = F.inline(F.array(*[F.struct(F.lit(bits).alias("bits"), F.xxhash64(chosen(bits)).alias("h1"), F.xxhash64(F.lit(1), chosen(bits)).alias("h2"))
                                  for bits in sets]))
        row = F.struct(*[f"v{i}" for i in width])
        groups = rows_sharing(place).select(each, row.alias("row")).groupBy("bits", "h1", "h2").agg(F.min("row").alias("a"), F.max("row").alias("b"))
        same = sum((F.when(F.col(f"a.v{i}") == F.col(f"b.v{i}"), 1 << i).otherwise(0) for i in width), F.lit(0))
        return groups.where("a <> b").select(same.alias("same")).distinct()

    rarest = lambda bits: min((i for i in width if bits >> i & 1), key=lambda i: (sharing[i], i), default=None)
    cost = lambda bits: sharing[rarest(bits)] if bits else total
    agreeing: set[int] = set()
    checked: set[int] = set()
    while new := sorted((c for c in _least_covers(len(columns), agreeing) if c not in checked), key=lambda c: (cost(c), c)):
        spent = list(accumulate(map(cost, new)))
        tried = [c for c, so_far in zip(new, spent) if so_far <= total] or new[:1]
        found: set[int] = set()
        for place in {rarest(c) for c in tried}:
            found |= {row.same for row in agreements([c for c in tried if rarest(c) == place], place).collect()}
        checked |= {c for c in tried if not any(c & ~agreed == 0 for agreed in found)}
        agreeing |= found
        agreeing = {a for a in agreeing if not any(a != b and a & b == a for b in agreeing)}
    keys = sorted(_least_covers(len(columns), agreeing))
    counts = rows.agg(*[F.count_if(F.col("nulls").bitwiseAND(F.lit(bits)) != 0).alias(str(bits)) for bits in keys]).first()
    names = lambda bits: [c for i, c in enumerate(columns) if bits >> i & 1]
    return spark.createDataFrame([(", ".join(names(bits)), len(names(bits)), counts[str(bits)]) for bits in keys],
                                 "column_names string, column_count int, null_rows long")
