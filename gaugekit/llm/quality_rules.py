"""Quality rules: counts every text must pass, and a likelihood test against trusted texts.

The test compares two multinomials over hashed words and word pairs: one of a
trusted set, one of the whole corpus. A text's verdict is the mean log-likelihood
ratio of its n-grams, so long and short texts meet the same threshold. An n-gram
that the corpus has but trusted texts lack speaks against a text; a rare one says
little either way.

Everything is DataFrame expressions. Each text is cut and hashed where it is read:
only n-gram counts are shuffled, at most ``BUCKETS`` rows from each task, and the
ratios come back as one array of ``BUCKETS`` numbers.

Null and empty texts have no words and fail the rule on length. A text whose
n-grams were never counted has a ratio of 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.frames import join_small

BUCKETS = 1 << 16
SMOOTHING = 2.0
# A text is kept while its mean log-likelihood ratio is at least this.
THRESHOLD = -0.1

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

WORD = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "#*$%&|<>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def symbols(text: Column) -> Column:
    """How many of ``SYMBOLS`` the text holds."""
    rest = text
    for c in SYMBOLS:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(rest)).otherwise(0).cast("long")


def _joined(codes: Column, gap: int) -> Column:
    """Each code hashed with the one ``gap`` places on."""
    return F.transform(codes, lambda x, i: F.xxhash64(x, F.get(codes, i + gap)))


def _bucket(code: Column) -> Column:
    return F.shiftrightunsigned(code, 48).cast("int")


def _repeats(codes: Column) -> Column:
    return F.size(F.array_distinct(codes)) < F.size(codes)


def repeated_words(pairs: Column) -> Column:
    """Words inside a window of ``REPEAT_WINDOW`` words that the text has twice or more."""

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def twice(by_code: Column) -> Column:
            def same(e: Column, k: Column) -> Column:
                before = (k > 0) & (F.get(by_code, F.greatest(k - 1, F.lit(0)))["g"] == e["g"])
                return before | F.coalesce(F.get(by_code, k + 1)["g"] == e["g"], F.lit(False))

            return F.sort_array(F.transform(F.filter(by_code, same), lambda e: e["i"]))

        def length(at: Column) -> Column:
            room = F.transform(at, lambda p, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(REPEAT_WINDOW))))
            return F.aggregate(room, F.lit(0).cast("long"), lambda total, n: total + n)

        return F.when(_repeats(grams), bind(bind(placed, twice), length)).otherwise(none)

    def windows(fours: Column) -> Column:
        whole = F.slice(_joined(fours, 4), 1, F.greatest(F.size(fours) - (REPEAT_WINDOW - 1), F.lit(0)))
        # Eight words repeat only where four do, which few texts have.
        return F.when(_repeats(fours), bind(whole, covered)).otherwise(none)

    none = F.lit(0).cast("long")
    return bind(_joined(pairs, 2), windows)


def with_codes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_codes``: hashes of the words, and of each word with the next, and the words' characters."""

    def coded(words: Column) -> Column:
        size = F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.length(w))
        return bind(
            F.transform(words, lambda w: F.xxhash64(w)),
            lambda h: F.struct(h.alias("words"), _joined(h, 1).alias("pairs"), size.alias("size")),
        )

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD + "+"), F.lit(0))
    return docs.withColumn("_codes", bind(words, coded))


def ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: the log-likelihood ratio of each bucket, trusted against all.

    ``trusted`` holds the ``doc_id`` of trusted documents. They and the corpus are
    counted whole, in one pass.
    """
    known = trusted.select("doc_id").dropna().distinct().withColumn("_trusted", F.lit(1)).checkpoint()
    marked = with_codes(join_small(docs.select("doc_id", "text"), known, "doc_id", "left"))
    grams = F.flatten(F.array("_codes.words", "_codes.pairs"))
    counts = (
        marked.select("_trusted", F.explode(grams).alias("code"))
        .groupBy(_bucket(F.col("code")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("all"), F.count("_trusted").alias("good"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    held = F.array_sort(F.collect_list(F.struct("bucket", F.coalesce("all", F.lit(0)).alias("all"), F.coalesce("good", F.lit(0)).alias("good"))))
    table = every.join(counts, "bucket", "left").agg(held.alias("held"), F.sum("all").alias("n_all"), F.sum("good").alias("n_good"))
    expected = F.col("n_good") / F.greatest(F.col("n_all"), F.lit(1))
    ratio = F.transform("held", lambda b: F.log((b["good"] + SMOOTHING) / (b["all"] * expected + SMOOTHING)))
    return table.select(F.coalesce(F.transform(ratio, lambda r: F.coalesce(r, F.lit(0.0))), F.array().cast("array<double>")).alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per document: the counts of the base rules, their verdict, the mean ratio, and whether it is kept."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def mean_ratio(codes: Column) -> Column:
        def total(start: Column, values: Column) -> Column:
            return F.aggregate(values, start, lambda sum_, x: sum_ + F.get(table, _bucket(x)))

        return F.try_divide(total(total(F.lit(0.0), codes["words"]), codes["pairs"]), F.size(codes["words"]) * 2)

    # A constant of the plan: as a joined column it would be copied into every row.
    digits = ",".join(f"{r:.5f}" for r in ratios(docs, trusted).first()["ratios"])
    table = F.split(F.lit(digits), ",").cast("array<double>")
    coded = with_codes(docs.select("doc_id", "text"))
    counted = coded.select(
        "doc_id",
        F.size("_codes.words").cast("long").alias("n_words"),
        F.col("_codes.size").alias("word_chars"),
        symbols(text).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_codes.pairs")).alias("n_repeat_words"),
        F.coalesce(mean_ratio(F.col("_codes")), F.lit(0.0)).alias("ratio"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (F.col("ratio") >= THRESHOLD)).alias("kept"),
        "ratio",
    )
