"""Conversations from messages that quote each other.

A reply shows what it answers to by quoting it: behind marks, below a divider
line, or as a sentence that it repeats.  Quoted sentences are hashed in a normal
form and joined to the messages that wrote them; the links give each message
its parent, its conversation and its place in it.  Everything here is DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.persist import frozen, written
from tabularis.sources import read_table

MARKS = r"^((?:[ \t]*>)+)"
#: A line that introduces a quotation.
ATTRIBUTION = r"(?i)\b(wrote|writes|schrieb|écrit|escribió)\s*:\s*$"
#: A line below which an earlier message follows.
DIVIDER = r"^\s*-{2,}\s*\p{L}[^-]*-{2,}\s*$"
SENTENCE_END = r"(?<=[.!?…])[\s\"”»)]+"
#: Shorter sentences are too common to show which message they come from.
LEAST_CHARS = 20
#: A sentence repeated without any mark counts as a quotation from this many words on ...
LEAST_WORDS = 5
#: ... unless more messages wrote it, as they do with greetings and footers.
MOST_WRITERS = 8


def _lines(text: str) -> Column:
    """Each line: how deeply it is quoted, and what stands after the marks."""
    def line(x: Column) -> Column:
        marks = F.regexp_extract(x, MARKS, 1)
        return F.struct(F.length(F.translate(marks, " \t", "")).alias("level"),
                        F.regexp_replace(x, MARKS + " ?", "").alias("text"))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), line)


def _below_dividers(lines: str, dividers: str) -> Column:
    """The lines, each one level deeper for every divider above it."""
    return F.transform(lines, lambda x, i: F.struct(
        (x["level"] + F.size(F.filter(dividers, lambda d: (d["at"] < i) & (d["level"] <= x["level"])))).alias("level"),
        x["text"].alias("text")))


def _normal(x: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(x), r"[\s\"“”„«»]+", " "))


def _passages(lines: Column) -> Column:
    """The whole text and its long sentences, with hash and length.

    Sentences are those of each line and those of all lines together, as a
    quotation may have new line breaks.
    """
    texts = F.transform(lines, lambda x: x["text"])
    whole = F.array(F.array_join(texts, " "))
    sentences = F.flatten(F.transform(F.concat(texts, whole), lambda x: F.split(x, SENTENCE_END)))

    def hashed(passages: Column, least: int) -> Column:
        normal = F.transform(passages, lambda x: F.struct(_normal(x).alias("normal"), F.trim(x).alias("text")))
        return F.transform(F.filter(normal, lambda x: F.length(x["normal"]) >= least), lambda x: F.struct(
            F.xxhash64(x["normal"]).alias("hash"), F.length(x["normal"]).alias("chars"), x["text"].alias("text")))

    return F.array_distinct(F.concat(hashed(whole, 1), hashed(sentences, LEAST_CHARS)))


def parse_quotes(messages: DataFrame, text_col: str) -> DataFrame:
    """``messages`` with ``own_text``, ``own_passages`` and, for each level, ``quoted`` passages."""
    raw = messages.withColumn("__raw", _lines(text_col)).withColumn("__dividers", F.filter(
        F.transform("__raw", lambda x, i: F.when(x["text"].rlike(DIVIDER), F.struct(i.alias("at"), x["level"].alias("level")))),
        F.isnotnull))
    parsed = raw.withColumn("__lines", F.when(F.size("__dividers") == 0, F.col("__raw")).otherwise(_below_dividers("__raw", "__dividers")))
    own = F.filter("__lines", lambda x, i: (x["level"] == 0) & ~x["text"].rlike(DIVIDER) & ~(
        x["text"].rlike(ATTRIBUTION) & F.coalesce(F.get("__lines", i + 1)["level"] > 0, F.lit(False))))
    parsed = parsed.withColumn("__own", own)
    levels = F.array_distinct(F.transform(F.filter("__lines", lambda x: x["level"] > 0), lambda x: x["level"]))
    return parsed.withColumns({
        "own_text": _trimmed(F.array_join(F.transform("__own", lambda x: x["text"]), "\n")),
        "own_passages": _passages(F.col("__own")),
        "quoted": F.transform(levels, lambda level: F.struct(
            level.alias("level"), _passages(F.filter("__lines", lambda x: x["level"] == level)).alias("passages"))),
    }).drop("__raw", "__dividers", "__lines", "__own")


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _quoted_passages(parsed: DataFrame) -> DataFrame:
    """``id, level, hash, chars`` of what is quoted, and ``writers`` and ``parent``: how many wrote it and who first.

    Level 0 has the sentences that a message repeats without any mark.
    """
    own = parsed.select("id", F.explode("own_passages").alias("p")).select("id", "p.*")
    wrote = own.groupBy("hash").agg(F.min("id").alias("parent"), F.count_distinct("id").alias("writers"))
    marked = parsed.select("id", F.explode("quoted").alias("q")).select(
        "id", F.col("q.level").alias("level"), F.explode("q.passages").alias("p")).select("id", "level", "p.hash", "p.chars")
    repeated = own.where(F.size(F.split(F.trim("text"), r"\s+")) >= LEAST_WORDS).select("id", F.lit(0).alias("level"), "hash", "chars")
    found = marked.unionByName(repeated).distinct().join(wrote, "hash").where("parent < id")
    return found.where((F.col("level") > 0) | (F.col("writers") <= MOST_WRITERS))


def quotation_links(found: DataFrame, parsed: DataFrame) -> DataFrame:
    """``id`` and ``parent``: the earlier message that wrote what a message quotes.

    Of messages that wrote the same passage the first counts, so a passage that
    very many messages hold is one row, unless deeper quotations tell them
    apart.  The parent is the message of the outermost marked quotation that can
    be found, else of repeated sentences; of several, the one with most quoted
    text, where text that many wrote counts less.
    """
    if not found.where("writers > 1 AND level > 0").isEmpty():
        own = parsed.select("id", F.explode("own_passages.hash").alias("hash"))
        found = found.unionByName(_told_apart(found, own)).groupBy("id", "level", "hash", "chars").agg(
            F.min(F.struct("writers", "parent")).alias("w")).select("id", "level", "hash", "chars", "w.*")
    nearest = F.when(F.col("level") == 0, F.lit(2**31 - 1)).otherwise(F.col("level"))
    return _most_quoted(found, "id", "level").groupBy("id").agg(F.min_by("parent", nearest).alias("parent"))


def _most_quoted(found: DataFrame, *keys: str) -> DataFrame:
    """The message with most quoted text for each of the keys."""
    return found.groupBy(*keys, "parent").agg(F.sum(F.col("chars") / F.col("writers")).alias("chars")).groupBy(*keys).agg(
        F.min_by("parent", F.struct(-F.col("chars"), "parent")).alias("parent"))


def _told_apart(found: DataFrame, own: DataFrame) -> DataFrame:
    """Quoted passages with several writers, each with the first writer that quotes the same message as deeply.

    What a message quotes ``n`` levels deep stands ``n`` levels deeper in a
    reply that quotes it.  Each level counts as the one message found for it,
    so rows grow with passages and levels, not with pairs of messages.
    """
    marked = found.where("level > 0")
    deeper = _most_quoted(marked, "id", "level").select("id", F.col("level").alias("below"), F.col("parent").alias("source"))
    several = marked.where("writers > 1").drop("parent", "writers")
    wrote = own.join(several.select("hash").distinct(), "hash", "left_semi").join(deeper, "id").groupBy(
        "hash", "below", "source").agg(F.min("id").alias("parent"), F.count("id").alias("writers"))
    asked = several.join(deeper, "id").where("below > level").withColumn("below", F.col("below") - F.col("level"))
    return asked.join(wrote, ["hash", "below", "source"]).where("parent < id").select(*found.columns)


def _rooted(links: DataFrame) -> DataFrame:
    """``id``, ``root`` and ``depth`` of every linked message.

    Each pass doubles the steps that are known, and messages that have reached
    the first one of their conversation take no part in the next.
    """
    active = links.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth"))
    done = active.limit(0)
    while True:
        known = done.unionByName(active)
        above = known.select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        joined = frozen(active.join(above, "root", "left"))
        done = done.unionByName(joined.where("higher IS NULL").select("id", "root", "depth"))
        active = joined.where("higher IS NOT NULL").select(
            "id", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"))
        if active.isEmpty():
            return done


def build_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                        order_cols: Sequence[str] | None = None) -> DataFrame:
    """``messages`` without quotations, each with its place in a conversation.

    ``order_cols`` tell which messages are earlier, by default ``id_col``.  Adds
    ``conversation_id`` (the first message), ``parent_id`` (null for it) and
    ``depth``; ordered by conversation and depth, every message follows what it
    replies to.  A message that quotes nothing known starts a conversation.  Null
    and empty texts stay as empty ones, every row stays, and columns that have
    the added names are replaced.  Rows with a null id are conversations without
    an id; rows that repeat an id count as one message when they are quoted.
    """
    added = ["conversation_id", "parent_id", "depth"]
    rest = [c for c in messages.columns if c not in added]
    place = F.struct(*(F.col(c) for c in order_cols or []), F.col(id_col).cast("bigint").alias("id"))
    known = F.when(F.col(id_col).isNotNull(), place)
    parsed = written(parse_quotes(messages.select(known.alias("id"), F.struct(*rest).alias("row"), F.col(text_col).alias("text")), "text"),
                     "quotations")
    found = written(_quoted_passages(parsed), "quoted-passages")
    links = frozen(quotation_links(found, parsed))
    repeats = found.where("level = 0").groupBy("id").agg(F.collect_set("hash").alias("repeats"))
    places = links.join(_rooted(links), "id").join(repeats, "id", "left").select("id", "parent", "root", "depth", "repeats")
    copied = F.filter("own_passages", lambda p: F.array_contains("repeats", p["hash"]))
    shown = F.when(F.col("repeats").isNull(), F.col("own_text")).otherwise(_trimmed(F.aggregate(
        copied, F.col("own_text"), lambda text, p: F.replace(text, p["text"], F.lit("")))))
    columns = [shown.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in rest]
    return parsed.join(places, "id", "left").select(
        *columns, F.coalesce("root.id", F.col("id.id")).alias("conversation_id"), F.col("parent.id").alias("parent_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"))


def mail_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The mail between sites and office as conversations, rebuilt from what the messages quote."""
    messages = read_table(spark, folder, "site_messages", ["message_id", "sent_at", "turn", "sender", "text"])
    return build_conversations(messages, order_cols=["sent_at", "turn"]).drop("turn")
