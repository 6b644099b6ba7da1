"""Quality rules: text statistics and lines that recur across a host's documents.

A host's menus, notices and footers show up as lines shared by a large part of
its documents. Lines are normalised (lower case, no outer spaces) and hashed;
for each host the distinct documents holding a line are counted, lines above
the limits are removed, and a document left with too little text is rejected.
Exact and near copies count about once, so a text is not taken for boilerplate
because it was collected many times: documents are told apart by the text around
their frequent lines, and copies share at least one of a few phrases drawn from it.

Everything runs in built-in expressions. Null texts and texts without words
have zero counts and fail the word minimum; a null host is a host of its own;
repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.columns import set_apart
from weighbridge.llm.words import WORD_BREAK, words
from weighbridge.sources.tables import read_table

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Low bits of a window's sort key that hold its position in the text, enough for any array.
POSITION_BITS = 31

# A line is boilerplate of its host when at least this many distinct documents
# and this share of the host's distinct documents hold it.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.05
# Documents are compared by one phrase of three words for each of these numbers: the one
# whose hash comes closest to it. An edit seldom hits all of them.
DRAWS = (0, 0x3C6EF372FE94F82B, 0x5A827999F5C7D1E3)
# A document is depleted when fewer characters, or a smaller share of them, remain.
LEAST_LEFT_CHARS = 50
LEAST_LEFT_SHARE = 0.2


def _covered(at: Column, width: int) -> Column:
    """Size of the union of ``[x, x + width)`` over ascending starts."""
    return F.aggregate(
        at, F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
        lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(width), x - s["last"])).alias("n")),
        lambda s: s["n"])


def text_statistics(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of each document and a struct ``stats`` of the counts the rules use.

    Each step is a projection of its own, so every array is built once and
    stays in generated code. A window is the hash of its words' hashes. Only
    texts with a repeated window are sorted, by the upper bits of the hashes;
    windows that meet there are compared by their full hashes.
    """
    low = F.lit((1 << POSITION_BITS) - 1).cast("long")
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(F.struct(*columns).alias("_kept"), F.coalesce("text", F.lit("")).alias("_text"))
    split = read.select("_kept", words(F.col("_text")).alias("_words"), lines.alias("_lines"),
                        F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"))
    hashed = split.select(
        "_kept", "n_symbols", F.size("_words").alias("_n"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    counts = ["_kept", "_n", "word_chars", "n_symbols", "n_dup_lines"]
    full = F.greatest(F.col("_n") - (WINDOW - 1), F.lit(0))
    shifted = [F.slice("_hashes", k + 1, full).alias(f"w{k}") for k in range(WINDOW)]
    windows = hashed.select(*counts, F.transform(F.arrays_zip(*shifted), lambda x: F.xxhash64(x)).alias("_windows"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    packed = windows.select(*counts, "_windows", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: h.bitwiseAND(F.bitwise_not(low)) + i))).alias("_packed"))
    near = packed.select(*counts, F.sort_array(F.transform(F.filter(F.col("_packed"), lambda x, k: (
        (k > 0) & ((F.get("_packed", k - 1).bitwiseXOR(x)).between(0, low)))
        | F.coalesce(F.get("_packed", k + 1).bitwiseXOR(x).between(0, low), F.lit(False))),
        lambda x: F.struct(F.get("_windows", x.bitwiseAND(low).cast("int")).alias("hash"),
                           x.bitwiseAND(low).cast("int").alias("at")))).alias("_near"))
    same = near.select(*counts, F.array_sort(F.transform(F.filter(F.col("_near"), lambda x, k: (
        (k > 0) & (F.get("_near", k - 1)["hash"] == x["hash"]))
        | F.coalesce(F.get("_near", k + 1)["hash"] == x["hash"], F.lit(False))),
        lambda x: x["at"])).alias("_at"))
    counted = F.struct(
        F.col("_n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(_covered(F.col("_at"), WINDOW), F.lit(0)).cast("long").alias("n_repeat_words"))
    # A value that depends on the partition id is not copied into later filters, where each
    # mention of a count would repeat all steps above.
    return same.select("_kept.*", F.when(F.spark_partition_id() >= 0, counted).alias("stats"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def _closest(draw: int, name: str) -> Column:
    return F.array_min(F.transform("hashes", lambda h: h.bitwiseXOR(F.lit(draw)))).alias(name)


def host_boilerplate(docs: DataFrame, host: Column) -> DataFrame:
    """Per host and distinct text: the keys and the length of its boilerplate lines.

    One row per distinct text that has such lines: ``host``, ``text_key``,
    ``gone`` (line keys) and ``gone_chars``. Lines on enough distinct texts are
    candidates; the phrases of a text's other lines are its mark. A mark that shares a
    phrase with others counts as a part of one document, so near copies count about
    once while short texts count by what is their own. Counts are merged before they
    are shuffled and keyed by host and line, so a large host is spread over tasks.
    """
    phrases = [f"phrase{k}" for k in range(len(DRAWS))]
    split = docs.select(
        host.alias("host"), F.xxhash64("text").alias("text_key"), F.explode(F.split("text", "\n")).alias("line"),
    ).where(F.length(F.trim("line")) > 0).select(
        "host", "text_key", _line_key(F.col("line")).alias("line_key"), F.length(F.trim("line")).alias("n"),
        F.split(F.trim("line"), WORD_BREAK).alias("words"))
    # each step is a projection of its own, so every array is built once a line
    keys = ["host", "text_key", "line_key", "n"]
    hashed = split.select(*keys, F.transform(
        "words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("hashes"))
    whole = hashed.select(*keys, F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(1))).alias("hashes"))
    lines = whole.select(*keys, *map(_closest, DRAWS, phrases)).groupBy("host", "text_key", "line_key").agg(
        F.sum("n").alias("n"), *[F.min(p).alias(p) for p in phrases])
    totals = (docs.select(host.alias("host"), F.xxhash64("text").alias("text_key")).distinct()
              .groupBy("host").agg(F.count("text_key").alias("all_documents")))
    candidates = (lines.groupBy("host", "line_key").agg(F.count("*").alias("documents"))
                  .where(F.col("documents") >= LINE_DOCUMENTS).join(totals, "host")
                  .withColumn("least", F.greatest(F.lit(LINE_DOCUMENTS), LINE_SHARE * F.col("all_documents")))
                  .where(F.col("documents") >= F.col("least")).select("host", "line_key", "least"))
    own = F.col("least").isNull()
    texts = (lines.join(candidates, ["host", "line_key"], "left").groupBy("host", "text_key").agg(
        F.collect_list(F.when(~own, F.struct("line_key", "n", "least"))).alias("held"),
        F.array(*[F.min(F.when(own, F.col(p))) for p in phrases]).alias("mark")).where(F.size("held") > 0))
    held = texts.select("host", "text_key", "mark", F.inline("held"))
    marked = held.select("host", "line_key", "least", "mark").distinct()
    shared = marked.select("host", "mark").distinct().select("host", "mark", F.posexplode("mark").alias("draw", "phrase"))
    sizes = shared.groupBy("host", "draw", "phrase").agg(F.count("*").alias("size"))
    copies = (shared.join(sizes, ["host", "draw", "phrase"]).groupBy("host", "mark")
              .agg(F.max("size").alias("size")))
    frequent = (marked.join(copies, ["host", "mark"], "left").groupBy("host", "line_key", "least")
                .agg(F.sum(1 / F.coalesce("size", F.lit(1))).alias("documents"))
                .where(F.col("documents") >= F.col("least") - 1e-6).select("host", "line_key"))
    return (held.join(frequent, ["host", "line_key"], "left_semi").groupBy("host", "text_key")
            .agg(F.collect_set("line_key").alias("gone"), F.sum("n").alias("gone_chars")))


def judge(docs: DataFrame, host: str = "source", carried: tuple[str, ...] = ("*",)) -> DataFrame:
    """The ``carried`` columns and a struct ``quality``: statistics, ``base_failed``, ``gone`` and ``kept``."""
    host_key = F.xxhash64(F.col(f"`{host}`"), F.col(f"`{host}`").isNull())
    found = host_boilerplate(docs, host_key).select(
        F.struct("host", "text_key").alias("_text"), F.struct("gone", "gone_chars").alias("_lines"))
    key = F.struct(host_key.alias("host"), F.xxhash64("text").alias("text_key"))
    stats = text_statistics(docs, F.struct(*carried).alias("_row"), F.length("text").alias("_chars"), key.alias("_text"))
    n, repeated = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n)
    gone = F.col("_lines.gone_chars")
    left = F.col("_chars") - gone
    depleted = gone.isNotNull() & ((left < LEAST_LEFT_CHARS) | (left < LEAST_LEFT_SHARE * F.col("_chars")))
    joined = stats.join(found, stats["_text"] == found["_text"], "left")
    return joined.select("_row.*", F.struct(
        "stats.*", failed.alias("base_failed"), F.col("_lines.gone").alias("gone"),
        F.coalesce(gone, F.lit(0)).alias("boilerplate_chars"), (~failed & ~depleted).alias("kept")).alias("quality"))


def run_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents"), carried=("doc_id",)).select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.boilerplate_chars")


def keep_sound(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The kept documents without their hosts' boilerplate lines, with their own columns."""
    docs, back = set_apart(docs)
    judged = judge(docs).where("quality.kept")
    cleaned = F.when(F.col("quality.gone").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"),
        lambda line: ~F.array_contains(F.col("quality.gone"), _line_key(line))), "\n"))
    return back(judged.withColumn("text", cleaned))
