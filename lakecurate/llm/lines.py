"""Line operators: site boilerplate and quality rules, as DataFrame expressions.

Both count on how many texts of a host a line stands. Copies of a text count
once, so a page that is stored many times does not turn into boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.scan import free_name, written

#: A line is boilerplate from this share of a host's texts on; on fewer texts it may be chance.
BOILERPLATE_RATIO, BOILERPLATE_TEXTS = 0.05, 3
#: A line is frequent from this share of a host's texts on; a text is depleted that keeps less of its words' characters.
FREQUENT_SHARE, FREQUENT_TEXTS, LEAST_KEPT = 0.05, 3, 0.5

MIN_WORDS, WINDOW_WORDS, MAX_REPEATED_PERCENT = 20, 8, 30
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def bare(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES))


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """Hash of a line without outer blanks and letter case; null for a blank line."""
    return F.when(bare(line) != "", F.xxhash64(F.lower(bare(line))))


def frequent_lines(
    docs: DataFrame, host_column: str, text_column: str, share: float, least_texts: int
) -> DataFrame:
    """Per host, the keys of lines on at least ``share`` and ``least_texts`` of its distinct texts.

    A text of n lines can only pass on n, so a host's list holds at most the
    mean number of lines of its texts divided by ``share``. Null hosts form a
    host of their own.
    """
    keys = F.array_distinct(F.filter(F.transform(lines_of(F.col(text_column)), line_key), lambda k: k.isNotNull()))
    # The text itself counts as one more key, 0, so that one count also gives the host's texts.
    keyed = docs.select(
        F.col(host_column).alias("host"),
        F.xxhash64(text_column).alias("copy"),
        F.explode(F.array_append(keys, F.lit(0).cast("long"))).alias("key"),
    )
    counts = keyed.distinct().groupBy("host", "key").agg(F.count("copy").alias("texts"))
    # What is left is small, is read twice, and took a pass over all texts.
    counts = written(docs.sparkSession, counts.where((F.col("key") == 0) | (F.col("texts") >= least_texts)), "line-counts")
    totals = counts.where("key = 0").select("host", F.col("texts").alias("total"))
    often = counts.where("key != 0").alias("c").join(
        totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host"))
    )
    often = often.where(F.col("texts") >= share * F.col("total"))
    return often.groupBy("c.host").agg(F.collect_list("key").alias("keys"))


def _with_frequent(docs: DataFrame, host: Column, often: DataFrame, keys: str) -> DataFrame:
    """``docs`` with the frequent lines of each row's host in the new column ``keys``."""
    other = free_name(docs, "host")
    often = often.select(F.col("host").alias(other), F.col("keys").alias(keys))
    joined = docs.join(often, host.eqNullSafe(F.col(other)), "left").drop(other)
    return joined.withColumn(keys, F.coalesce(keys, F.array().cast("array<bigint>")))


def drop_boilerplate(
    docs: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    least_texts: int = BOILERPLATE_TEXTS,
) -> DataFrame:
    """``docs`` without the lines that a host repeats on much of its pages.

    Returns every input row and column, with the remaining lines in the text
    column and ``lines_dropped`` (``lines_dropped_`` beside a column of that
    name). Lines are compared without outer blanks and letter case; blank lines stay. Null
    texts stay null; rows with a null host form a host; repeated rows stay
    repeated and count as one page. A host of fewer than ``least_texts`` pages
    loses nothing.
    """
    often = frequent_lines(docs, host_column, text_column, ratio, least_texts)
    keys = free_name(docs, "keys")
    joined = _with_frequent(docs, F.col(f"`{host_column}`"), often, keys)
    text = F.col(f"`{text_column}`")
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains(F.col(keys), line_key(x)), F.lit(False)))
    cut = F.when(F.size(keys) == 0, F.struct(text.alias("text"), F.lit(0).alias("dropped"))).otherwise(
        let(kept, lambda k: F.struct(F.array_join(k, "\n").alias("text"), (F.size(F.split(text, "\n")) - F.size(k)).alias("dropped")))
    )
    result = free_name(joined, "cut")
    dropped = F.when(text.isNull(), 0).otherwise(F.col(result)["dropped"])
    columns = [F.col(result)["text"].alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns]
    return joined.withColumn(result, cut).select(*columns, dropped.cast("long").alias(free_name(docs, "lines_dropped")))


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words inside windows of ``size`` words that an array of words holds at least twice."""
    last = F.size(words) - size

    def spans(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))

        def twice(p: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(p, j)["key"] == x["key"], F.lit(False))
            return F.array_sort(F.transform(F.filter(p, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

        def covered(at: Column) -> Column:
            new = F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size))))
            return F.aggregate(new, F.lit(0).cast("long"), lambda n, x: n + x)

        return let(let(placed, twice), covered)

    def count(w: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(w, i, size)))
        none = F.lit(0).cast("long")
        return let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), none).otherwise(spans(k)))

    return F.when(last < 1, F.lit(0).cast("long")).otherwise(let(words, count))


def judge_quality(
    docs: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    share: float = FREQUENT_SHARE,
    least_texts: int = FREQUENT_TEXTS,
    least_kept: float = LEAST_KEPT,
) -> DataFrame:
    """``docs`` with the figures of each text and the verdict ``kept``.

    A text fails if it has fewer than ``MIN_WORDS`` words, if more than
    ``MAX_REPEATED_PERCENT`` of them stand in repeated windows, or if it is
    depleted: without the lines that its host repeats on ``share`` of its
    pages, less than ``least_kept`` of its characters remain. Returns every
    input row and column, and the struct ``quality`` (``quality_`` beside a
    column of that name). Null texts have no words; rows with a null host form a host;
    repeated rows stay repeated and count as one page.
    """
    often = frequent_lines(docs, host_column, text_column, share, least_texts)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    words = F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: bare(x) != "")
    figures = F.struct(
        let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("words"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        # With these the text itself need not take part in the join below.
        F.transform(lines, lambda x: F.struct(line_key(x).alias("key"), F.char_length(bare(x)).alias("chars"))).alias("lines"),
    )
    measured, keys = free_name(docs, "figures"), free_name(docs, "keys")
    joined = _with_frequent(docs.withColumn(measured, figures), F.col(f"`{host_column}`"), often, keys)
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    lost = chars(F.filter(F.col(measured)["lines"], lambda x: F.array_contains(F.col(keys), x["key"])))
    f = F.col(measured)
    failed = (f["words"]["n_words"] < MIN_WORDS) | (
        100 * f["words"]["n_repeat_words"] > MAX_REPEATED_PERCENT * f["words"]["n_words"]
    )
    depleted = F.when(F.size(keys) > 0, lost > (1 - least_kept) * chars(f["lines"])).otherwise(F.lit(False))
    quality = F.struct(
        f["words"]["n_words"].alias("n_words"),
        f["words"]["word_chars"].alias("word_chars"),
        f["n_symbols"].alias("n_symbols"),
        f["n_dup_lines"].alias("n_dup_lines"),
        f["words"]["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("failed"),
        (~failed & ~depleted).alias("kept"),
    )
    return joined.withColumn(free_name(docs, "quality"), quality).drop(measured, keys)


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_boilerplate(docs).select("doc_id", "source", "text", "lines_dropped")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    q = F.col("quality")
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        *(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        q["failed"].alias("base_failed"),
        q["kept"].alias("kept"),
    )
