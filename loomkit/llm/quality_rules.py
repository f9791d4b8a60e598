"""Quality rules with cutoffs that reject few good documents, by guarantee.

A rule rejects documents whose value of some measure is above a cutoff.  The
rules of a language are set together to one of a few levels.  Labelled documents
say how many good ones a level would reject.  A level is allowed only where an
exact binomial test shows that the true share is within the limit.

Levels are tested from the mildest on, and the first that fails ends the tests.
In such a fixed order each test may use the whole error chance of its language,
which is an equal part of the total; so few labels are needed.  The strictest
allowed level is used; a language with too few labels to allow any keeps all its
documents.

All of it is Spark SQL expressions: nothing leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.tables import WHITE_SPACE, read_corpus_table, stored

#: Share of a language's good documents that its rules may reject together, and
#: the chance that those of any language reject more.
MAX_FALSE_REJECTIONS = 0.02
ERROR_CHANCE = 0.05
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Measures and their cutoffs at each level, strictest first.
CUTOFFS: dict[str, tuple[float, ...]] = {
    "symbols_a_word": (0.1, 0.2, 0.4, 0.8, 1.6),
    "marks_a_word": (0.2, 0.4, 0.8, 1.2, 1.6),
    "duplicate_line_share": (0.1, 0.2, 0.3, 0.5, 0.7),
    "word_length": (9.0, 11.0, 14.0, 20.0, 40.0),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, also inside other lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur twice or more in the array."""
    n = 5

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def twice(s: Column) -> Column:
            near = lambda i: F.get(s, i)["w"]
            return F.array_sort(
                F.filter(
                    F.transform(
                        s,
                        lambda e, i: F.when(
                            F.coalesce(e["w"] == near(F.when(i > 0, i - 1)), F.lit(False))
                            | F.coalesce(e["w"] == near(i + 1), F.lit(False)),
                            e["i"],
                        ),
                    ),
                    lambda i: i.isNotNull(),
                )
            )

        steps = lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(n), F.coalesce(F.get(at, i + 1) - p, F.lit(n)))),
            F.lit(0).cast("long"),
            lambda total, step: total + step,
        )
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _let(_let(placed, twice), steps)
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - n), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(n)))
        ),
    )
    return F.when(F.size(words) < n, F.lit(0).cast("long")).otherwise(_let(windows, covered))


def with_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words`` and the measures of ``CUTOFFS``.  All are 0 for a null or
    empty text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    words = F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda w: w != "")
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    lines = _let(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WHITE_SPACE}]")),
        lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")),
    )
    share = lambda a, b: F.coalesce(a / F.nullif(b, F.lit(0)), F.lit(0.0))
    counted = docs.withColumns({"_counts": counts, "_lines": lines})
    return counted.withColumns({
        "n_words": F.col("_counts.n_words"),
        "word_chars": F.col("_counts.word_chars"),
        "n_symbols": without("#*$%&|<>").cast("long"),
        "n_dup_lines": F.col("_lines.again").cast("long"),
        "n_repeat_words": F.col("_counts.n_repeat_words"),
        "marks_a_word": share(without("!?"), F.col("_counts.n_words")),
        "duplicate_line_share": share(F.col("_lines.again"), F.col("_lines.n")),
    }).withColumns({
        "symbols_a_word": share(F.col("n_symbols"), F.col("n_words")),
        "word_length": share(F.col("word_chars"), F.col("n_words")),
    }).drop("_counts", "_lines")


def _chance_of_so_few(rejected: Column, n: Column, share: float) -> Column:
    """``P(X <= rejected)`` for a binomial X of ``n`` trials with chance ``share``.

    Terms are summed as logarithms.  More rejections than expected prove
    nothing, so they count as chance 1 without a sum.
    """
    odds = math.log(share / (1 - share))
    first = n * math.log1p(-share)
    add = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))

    def step(acc: Column, j: Column) -> Column:
        term = acc["term"] + F.log((n - j + 1) / j) + odds
        return F.struct(term.alias("term"), add(acc["total"], term).alias("total"))

    summed = F.aggregate(
        F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), F.greatest(rejected, F.lit(1))))
        .otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), first.alias("total")), step, lambda acc: F.exp(acc["total"]),
    )
    return F.when(rejected > n * share, 1.0).otherwise(summed)


def controlled_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row a stratum that has an allowed level: the stratum and a column with
    the cutoff of each measure.

    ``measured`` has ``doc_id``, the stratum and the measures; ``labels`` has
    ``doc_id`` and ``quality``, 1 for good documents.
    """
    levels = range(len(next(iter(CUTOFFS.values()))))
    rejected = lambda k: F.greatest(*(F.col(m) > cutoffs[k] for m, cutoffs in CUTOFFS.items()))
    good = (
        measured.select("doc_id", F.col(stratum).alias("stratum"), *CUTOFFS)
        .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
        .groupBy("stratum").agg(F.count("*").alias("n"), *(F.count_if(rejected(k)).alias(f"rejected_{k}") for k in levels))
    )
    good = stored(good, "quality-labels")
    error = ERROR_CHANCE / max(good.count(), 1)
    failed = lambda k: _chance_of_so_few(F.col(f"rejected_{k}"), F.col("n"), MAX_FALSE_REJECTIONS) > error
    # From the mildest on, the level before the first that fails.
    level = F.coalesce(*(F.when(failed(k), k + 1) for k in reversed(levels)), F.lit(0))
    return good.withColumn("level", level).where(F.col("level") < len(levels)).select(
        "stratum", *(F.get(F.array(*map(F.lit, cutoffs)), F.col("level")).alias(m) for m, cutoffs in CUTOFFS.items())
    )


def with_verdict(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with measures.

    ``base_failed`` is for texts of fewer than 10 words, or with over a fifth of
    the words in repeated windows.  ``kept`` is false for those and for
    documents above a cutoff of their stratum.  A null stratum is one of its
    own; documents of a stratum without cutoffs pass.  Repeated rows get equal
    verdicts.
    """
    cutoffs = stored(controlled_cutoffs(measured, labels, stratum), "quality-cutoffs")
    above = F.lit(False)
    for m in CUTOFFS:
        above = above | F.coalesce(F.col(f"d.{m}") > F.col(f"c.{m}"), F.lit(False))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    joined = measured.alias("d").join(
        cutoffs.alias("c"), F.col(f"d.{stratum}").eqNullSafe(F.col("c.stratum")), "left"
    )
    return joined.select("d.*", failed.alias("base_failed"), (~failed & ~above).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    measured = stored(with_measures(docs.select("doc_id", "lang", "text")).drop("text"), "quality-measures")
    judged = with_verdict(measured, read_corpus_table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns unchanged."""
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", "lang", "text")
    measured = stored(with_measures(packed).drop("text"), "quality-measures")
    return with_verdict(measured, labels).where("kept").select("doc.*")
