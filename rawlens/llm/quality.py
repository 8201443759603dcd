"""Quality rules: fixed text rules, then robust multivariate outliers.

A document passes when it is long enough, does not mostly repeat itself, and its
text statistics lie close to those of its language and source. Centre and spread
of each group are minimum-covariance-determinant estimates: the mean and
covariance of the three quarters of the group that lie closest together, found
by repeated concentration steps. Junk therefore does not widen the limits that
are to catch it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rawlens.llm.text import WHITE_SPACE, let, words
from rawlens.session import fresh_dir, shared_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Share of a group that the estimates rest on.
CORE = 0.75
#: How many documents' worth of the whole corpus each group's estimates take in.
BORROWED = 50
#: Concentration ends when a step shrinks the logarithm of the spread by less than this on average.
SETTLED = 0.01
#: Parts of a group that are measured against its estimates apart.
PARTS = 16
#: The statistics judged, and the least spread (standard deviation) each is given.
SPREADS = {"word_length": 0.06, "symbols": 0.06, "repeated_lines": 0.25, "repeated_words": 0.15}
#: Median and rejection limit of a chi-squared variable with four degrees of freedom;
#: one ordinary document in ten thousand lies beyond the limit.
MEDIAN, LIMIT = 3.357, 23.5


def repeated_words(word_list: Column) -> Column:
    """Words inside three-word windows that occur at least twice, the first included.

    Windows are compared by 64-bit hash. They are sorted with their positions, so
    equal ones are neighbours and long texts take n log n steps.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.filter(
            s, lambda x, j: x["h"].eqNullSafe(F.get(s, j - 1)["h"]) | x["h"].eqNullSafe(F.get(s, j + 1)["h"])))
        spans = F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            F.size(F.array_distinct(F.flatten(spans))))

    windows = let(word_list, lambda w: F.transform(
        F.slice(w, F.lit(3), F.size(w)), lambda third, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), third)))
    return let(windows, covered).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules use; all 0 for a NULL or empty text."""
    given = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(given, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    return F.struct(
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("again"))).alias("words"),
        F.length(F.translate(given, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(given) - F.length(F.translate(given, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"))


def _factor(moments: DataFrame) -> DataFrame:
    """Mean ``m_i`` and Cholesky factor ``l_ij`` of the covariance of each group, from its moments.

    Each group is estimated as if :data:`BORROWED` documents drawn from the whole
    corpus belonged to it. A large group hardly notices, a small one takes over what
    is usual elsewhere.
    """
    names = [c for c in moments.columns if c[:2] in ("m_", "s_")]
    overall = moments.agg(*[F.sum(F.col(c) * F.col("n")).alias(c) for c in names], F.sum("n").alias("n")).first()
    blend = lambda c: (F.col(c) * F.col("n") + (overall[c] or 0.0) / (overall["n"] or 1) * BORROWED) / (F.col("n") + BORROWED)
    out = moments.select("own", "n", *[blend(c).alias(c) for c in names])
    for j, name in enumerate(SPREADS):
        for i in range(j, len(SPREADS)):
            left = F.col(f"s_{i}{j}") - F.col(f"m_{i}") * F.col(f"m_{j}") - sum((F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}") for k in range(j)), F.lit(0.0))
            if i == j:  # the least spread also keeps the root from vanishing
                left = F.greatest(left + SPREADS[name] ** 2, F.lit(SPREADS[name] ** 2))
            out = out.withColumn(f"l_{i}{j}", F.sqrt(left) if i == j else left / F.col(f"l_{j}{j}"))
    return out.drop(*[c for c in names if c[:2] == "s_"])


def _moments(stats: DataFrame) -> DataFrame:
    """Number of documents, means and mean products of the statistics of each group."""
    names = list(SPREADS)
    return stats.groupBy("own").agg(
        F.count("*").alias("n"), *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)],
        *[F.avg(F.col(names[i]) * F.col(names[j])).alias(f"s_{i}{j}") for i in range(len(names)) for j in range(i + 1)])


def _squared_distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's estimates."""
    solved: list[Column] = []
    for i, name in enumerate(SPREADS):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}{i}"))
    return sum((x ** 2 for x in solved), F.lit(0.0))


def _features() -> list[Column]:
    """The transformed statistics: a logarithm for lengths, square roots for shares."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))).alias("word_length"),
            share("n_symbols", "word_chars").alias("symbols"), share("n_dup_lines", "n_lines").alias("repeated_lines"),
            share("n_repeat_words", "n_words").alias("repeated_words")]


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``row`` (the document), its counts, ``base_failed`` and the transformed statistics."""
    return (docs.select(F.struct("*").alias("row"), F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")).alias("own"),
                        text_statistics(F.col(text_col)).alias("s"))
            .select("row", "own", F.col("s.words.n").alias("n_words"), F.col("s.word_chars").alias("word_chars"),
                    F.col("s.n_symbols").alias("n_symbols"), F.col("s.lines.again").alias("n_dup_lines"),
                    F.col("s.words.again").alias("n_repeat_words"), F.col("s.lines.n").alias("n_lines"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .select("*", *_features()))


def fit_limits(measured: DataFrame) -> DataFrame:
    """Robust estimates for each language and source, from the documents that pass the fixed rules.

    One row per ``own`` (language and source) with such documents, with ``limit``, the
    squared distance beyond which a document is an outlier. Concentration goes on
    until the determinants of the covariances stop falling.
    """
    # A large group is spread over several tasks: each of its parts meets a copy of the estimates.
    part = F.pmod(F.xxhash64(*SPREADS), F.lit(PARTS)).cast("int").alias("part")
    stats = measured.where(~F.col("base_failed")).select("own", part, *SPREADS).checkpoint()
    spread_out = lambda estimates: estimates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    distances = lambda estimates: stats.join(spread_out(estimates.drop("n")), ["own", "part"]).withColumn("distance", _squared_distance())
    quantile = lambda rows, q: rows.groupBy("own").agg(F.percentile_approx("distance", F.lit(q), 1000).alias("edge"), F.count("*").alias("n"))

    middle = stats.groupBy("own").agg(F.count("*").alias("n"), *[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in SPREADS])
    spread = {n: (F.col(n)[2] - F.col(n)[0]) / 1.349 for n in SPREADS}
    estimates = _factor(middle.select(
        "own", "n", *[F.col(n)[1].alias(f"m_{i}") for i, n in enumerate(SPREADS)],
        *[(F.col(a)[1] * F.col(b)[1] + (spread[a] ** 2 if a == b else 0.0)).alias(f"s_{i}{j}")
          for i, a in enumerate(SPREADS) for j, b in enumerate(SPREADS) if j <= i])).checkpoint()
    volume = sum((F.log(f"l_{i}{i}") for i in range(len(SPREADS))), F.lit(0.0))
    before = None
    while True:
        near = distances(estimates)
        core = near.join(spread_out(quantile(near, CORE).drop("n")), ["own", "part"]).where("distance <= edge")
        estimates = _factor(_moments(core)).checkpoint()
        now = estimates.agg(F.sum(volume * F.col("n")) / F.sum("n")).first()[0]
        if now is None or before is not None and now > before - SETTLED:
            break
        before = now
    # The core's covariance is too small by a factor that the median distance shows.
    edges = quantile(distances(estimates), 0.5).checkpoint()
    usual = edges.agg(F.sum(F.col("edge") * F.col("n")) / F.sum("n")).first()[0] or MEDIAN
    edge = (F.col("edge") * F.col("n") + usual * BORROWED) / (F.col("n") + BORROWED)
    limits = edges.select("own", (F.greatest(edge / MEDIAN, F.lit(1.0)) * LIMIT).alias("limit"))
    return estimates.drop("n").join(limits, "own").checkpoint()


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``distance`` and ``kept`` to measured documents.

    A document is kept if it passes the fixed rules and does not lie beyond its
    group's limit. A group without a limit has no document that passes the rules.
    """
    return (measured.join(limits, "own", "left").withColumn("distance", _squared_distance())
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("distance") > F.col("limit"), F.lit(False))))


def assess(docs: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """The counts and the verdict of every document, one row each.

    A NULL or empty text has no words, so it fails the fixed rules. NULL languages
    and sources form groups of their own.
    """
    shared_dir(docs.sparkSession)
    measured = measure(docs, **columns).withColumn("id", F.col("row").getField(id_col)).drop("row").checkpoint()
    return judge(measured, fit_limits(measured)).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def keep_sound(docs: DataFrame, **columns) -> DataFrame:
    """The documents that pass, with the columns of ``docs``.

    Texts are measured once; documents wait beside their figures in the shared folder.
    """
    stored = fresh_dir(docs.sparkSession, "measured")
    measure(docs, **columns).write.parquet(stored)
    measured = docs.sparkSession.read.parquet(stored)
    return judge(measured, fit_limits(measured)).where("kept").select("row.*")
