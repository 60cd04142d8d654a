"""Finds personal data: known formats, and identifiers that stand in the same contexts.

Emails, IP addresses, payment cards and phone numbers are found by their form.
These seeds induce lexical patterns, the two words before them. Patterns and
the values seen in them form a bipartite graph on which confidence spreads in
rounds: a pattern is as good as the share of its values that are known, a
value as good as the patterns it stands in. Other values with a digit, also in
groups with blanks between, are reported if good patterns introduce them. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.lines import let
from lakecurate.llm.scan import written

KINDS = ("email", "ip", "card", "phone", "identifier")
#: A possessive form of each pattern, so that no text makes matching slow.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A word with a digit, and groups after it: more digits, or letters between digits as in bank accounts.
IDENTIFIER = (
    r"(?<![A-Za-z0-9_.-])(?=[A-Za-z_.-]*+[0-9])[A-Za-z0-9]++(?:[_.-]++[A-Za-z0-9]++)*+"
    r"(?: (?:[A-Z]{4}(?= [0-9])|[A-Z]{0,4}+[0-9][A-Z0-9]*+)(?![A-Za-z0-9_-]))*+"
)
BYTE_PARTS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"

#: Rounds of scoring, distinct known values that a pattern needs, and the confidence that a new value needs.
ROUNDS, SUPPORT, CONFIDENCE = 3, 5, 0.8
#: Matches whose places are added up in one go.
BLOCK = 64
PLACED = "array<struct<start: bigint, end: bigint, value: string, pattern: string>>"


def totals_before(sizes: Column) -> Column:
    """For each element of an array of numbers, the sum of those before it."""
    zero = F.lit(0).cast("long")

    def running(values: Column) -> Column:
        kind = "struct<at: bigint, out: array<bigint>>"
        start = F.struct(zero.alias("at"), F.array().cast("array<bigint>").alias("out")).cast(kind)
        add = lambda acc, n: F.struct((acc["at"] + n).alias("at"), F.array_append(acc["out"], acc["at"]).alias("out")).cast(kind)
        return F.aggregate(values, start, add, lambda acc: acc["out"])

    # Appending copies an array, so blocks are added up first and then continued inside.
    starts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda i: F.slice(sizes, i, BLOCK))

    def joined(parts: Column) -> Column:
        before = running(F.transform(parts, lambda p: F.aggregate(p, zero, lambda a, n: a + n)))
        return F.flatten(F.zip_with(parts, before, lambda p, b: F.transform(running(p), lambda x: x + b)))

    return let(blocks, joined)


def placed_matches(text: Column, pattern: str) -> Column:
    """(start, end, value, pattern) of all matches; offsets in code points, the end exclusive.

    ``pattern`` is what ``_pattern`` makes of the text before, in which an
    earlier match stands for its kind.
    """
    empty = F.array().cast(PLACED)

    def place(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda p: (F.char_length(p["before"]) + F.char_length(p["value"])).cast("long"))

        def one(begin: Column, p: Column, i: Column) -> Column:
            start = begin + F.char_length(p["before"])
            earlier = [F.concat(F.get(pairs, i - n)["before"], F.lit("<>")) for n in (2, 1)]
            whole = F.concat(*[F.when(i >= n, e).otherwise("") for n, e in zip((2, 1), earlier)], p["before"])
            context = F.coalesce(_pattern(p["before"]), F.when(i > 0, _pattern(whole)))
            return F.struct(start.alias("start"), (start + F.char_length(p["value"])).alias("end"), p["value"].alias("value"), context.alias("pattern"))

        return let(totals_before(sizes), lambda before: F.transform(pairs, lambda p, i: one(F.get(before, i), p, i)))

    between = F.split(text, pattern, -1)

    def found(values: Column) -> Column:
        pairs = F.zip_with(values, F.slice(between, 1, F.size(values)), lambda v, b: F.struct(v.alias("value"), b.alias("before")))
        return F.when(F.size(values) == 0, empty).otherwise(let(pairs, place))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)


def passes_luhn(value: Column) -> Column:
    """Whether the digits in ``value`` have a valid check digit."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")

    def worth(digit: Column, i: Column) -> Column:
        n = F.coalesce(digit.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 0, n).otherwise(F.when(n > 4, 2 * n - 9).otherwise(2 * n))

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda a, x: a + x) % 10 == 0


def known_formats(text: Column) -> Column:
    """Spans (rank in ``KINDS``, start, end, value, pattern) of all data of known form, by kind and start."""
    digits = lambda v: F.char_length(F.regexp_replace(v, "[^0-9]", ""))
    # A cheap test of the whole text spares most texts the search.
    searches = [
        (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        (IP, text.rlike(r"[0-9]\.[0-9]"), lambda v: v.rlike(BYTE_PARTS)),
        (CARD, text.rlike("[0-9][ -]?[0-9]"), passes_luhn),
        (PHONE, F.contains(text, F.lit("+")), lambda v: digits(v).between(8, 15)),
    ]
    found = []
    for rank, (pattern, likely, valid) in enumerate(searches):
        spans = F.transform(
            F.filter(placed_matches(text, pattern), lambda m: valid(m["value"])),
            lambda m: F.struct(F.lit(rank).alias("kind"), m["start"], m["end"], m["value"], m["pattern"]),
        )
        found.append(F.when(likely, spans).otherwise(F.array().cast(SPANS)))
    return F.concat(*found)


SPANS = "array<struct<kind: int, start: bigint, end: bigint, value: string, pattern: string>>"


def _pattern(before: Column) -> Column:
    """The last two words before a value, in lower case and with digits alike; null without two words."""
    words = F.regexp_extract(F.lower(before), r"(?<!\S)(\S++\s++\S++)\s*+$", 1)
    return F.nullif(F.regexp_replace(F.regexp_replace(words, r"\s+", " "), "[0-9]", "0"), F.lit(""))


def discover(mentions: DataFrame) -> DataFrame:
    """(pattern, value) pairs that the graph of patterns and values makes confident.

    ``mentions`` has ``pattern``, ``value`` and ``seed``. Every round costs two
    aggregations that combine before they shuffle and two joins.
    """
    spark = mentions.sparkSession
    edges = mentions.where("pattern is not null").groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    # A pattern without enough seeds at the start can only gain them through patterns that have them.
    edges = written(spark, edges.withColumn("known", F.col("seed").cast("double")), "patterns")
    for _ in range(ROUNDS):
        patterns = edges.groupBy("pattern").agg(F.sum("known").alias("support"), F.count("value").alias("values"))
        patterns = patterns.where(F.col("support") >= SUPPORT).select("pattern", (F.col("support") / F.col("values")).alias("trust"))
        scored = edges.drop("known", "trust").join(patterns, "pattern", "left").withColumn("trust", F.coalesce("trust", F.lit(0.0)))
        doubt = F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9))))
        values = scored.groupBy("value").agg(F.greatest(F.max("seed").cast("double"), 1 - F.exp(doubt)).alias("known"))
        edges = written(spark, scored.join(values, "value"), "patterns")
    return edges.where((F.col("trust") >= CONFIDENCE) & (F.col("known") >= CONFIDENCE) & ~F.col("seed")).select("pattern", "value")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All personal data of every text.

    Returns one row per input row: the id column and ``spans``, an array of
    (kind, start, end, value) by kind in the order of ``KINDS``, then start;
    offsets count code points, and the end is exclusive. Spans of different
    kinds may overlap, except that identifiers keep clear of the others. Null
    texts count as empty; repeated rows stay repeated and count once as
    evidence; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    others = F.when(text.rlike("[0-9]"), placed_matches(text, IDENTIFIER)).otherwise(F.array().cast(PLACED))
    scanned = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .select("id", known_formats(text).alias("spans"), others.alias("others"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    scanned = written(spark, scanned, "personal-data")

    def mentions(column: str, seed: bool) -> DataFrame:
        m = scanned.select("row", F.explode(column).alias("m"))
        return m.select("row", "m.start", "m.end", "m.value", "m.pattern", F.lit(seed).alias("seed"))

    # Among the spans of one text by start, one that begins before all earlier ones have ended overlaps.
    known, by_start = mentions("spans", True), Window.partitionBy("row").orderBy("start", F.desc("seed"))
    ends = F.max(F.when(F.col("seed"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    by_end = Window.partitionBy("row").orderBy(F.desc("start"), "seed")
    starts = F.min(F.when(F.col("seed"), F.col("start"))).over(by_end.rowsBetween(Window.unboundedPreceding, -1))
    both = known.unionByName(mentions("others", False)).withColumns({"ends": ends, "starts": starts})
    overlaps = (F.coalesce("ends", "start") > F.col("start")) | (F.coalesce("starts", "end") < F.col("end"))
    unseen = both.where(~F.col("seed") & ~overlaps).drop("ends", "starts")
    trusted = discover(known.unionByName(unseen))
    new = unseen.join(trusted, ["pattern", "value"]).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(F.lit(4).alias("kind"), "start", "end", "value"))).alias("new")
    )
    names = F.array(*map(F.lit, KINDS))
    listed = F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"]))
    spans = F.when(F.col("new").isNull(), listed).otherwise(F.concat(listed, F.col("new")))
    named = F.transform(spans, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"], s["end"], s["value"]))
    return scanned.join(new, "row", "left").select(F.col("id").alias(id_column), named.alias("spans"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and places."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "identifier")
    return found.select(
        "doc_id",
        *map(count, KINDS[:4]),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
