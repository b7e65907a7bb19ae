"""Secrets in texts: known formats, and random-looking strings by their entropy.

Three patterns find credentials that are named or have a known format.  Beside
them, every long string without white space is a candidate.  A window slides
over it, and the string is a finding if the Shannon entropy of some window
reaches the limit of the string's character class.  The characters in the
window are counted incrementally: a step adds one and takes one away.
Strings on the allow-list, such as plain numbers and names, are left out.
Everything here is DataFrame functions.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.sources import read_table

# A credential that is named and then given, and the same with a value long enough to be one.
_NAMED = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGNMENT = rf"(?i){_NAMED}[A-Za-z0-9+/_.=-]+"
LONG_ASSIGNMENT = rf"(?i)^{_NAMED}[A-Za-z0-9+/_.=-]{{12,}}$"
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEXADECIMAL = "(?<![0-9a-f])[0-9a-f]{16,}"

#: Kinds of findings in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Characters that the entropy is taken over.
WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
CANDIDATE = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{WINDOW},}}={{0,2}}"
#: Character classes, narrowest first, each with the least entropy in bits of a window that counts as random.
CLASSES = (("^(?:[0-9a-f]+|[0-9A-F]+)$", 3.0), ("^[A-Z2-7]+=*$", 3.6), ("", 3.8))
#: Strings that are no secrets although they look random.
ALLOWED = (
    "^[^0-9]*$",  # words, names and paths
    "^[^A-Za-z]*$",  # numbers, dates and telephone numbers
    "^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    "^sha(?:1|256|384|512)-",  # published checksums
    "(?i)example|placeholder|x{6}",
)


def with_value(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)`` with ``value`` worked out once, also where ``make`` uses it in a loop."""
    return F.get(F.transform(F.array(value), make), 0)


def running_sums(values: Column, block: int = 1000) -> Column:
    """Running sums of an array of integers.

    Appending copies an array, so sums are first taken in blocks, which keeps
    long arrays cheap.
    """
    def summed(part: Column, start: Column) -> Column:
        zero = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, zero, lambda so_far, x: F.struct(
            (so_far["sum"] + x).alias("sum"), F.array_append(so_far["all"], so_far["sum"] + x).alias("all")), lambda done: done["all"])

    def in_blocks(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / block).cast("int")
        parts = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * block + 1, F.lit(block)))
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, x: total + x))
        return with_value(summed(F.concat(F.array(F.lit(0)), totals), F.lit(0)), lambda starts: F.flatten(
            F.transform(parts, lambda part, k: summed(part, F.get(starts, k)))))

    return F.when(F.size(values) == 0, values).otherwise(with_value(values, in_blocks))


def _random_part(text: Column, limit: Column) -> Column:
    """``first`` and ``last`` offset of the windows of ``text`` that reach ``limit``; nulls without any.

    With counts c in a window of w characters, its entropy is
    log2(w) - sum(c log2(c)) / w.  The sum changes only in the two characters
    that enter and leave.
    """
    weights = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)))
    codes = F.transform(F.split(text, ""), lambda x: F.instr(F.lit(ALPHABET), x) - 1)

    def step(so_far: Column, x: Column) -> Column:
        enters, leaves, at = x["enters"], x["leaves"], x["at"]
        more, less = F.get(so_far["counts"], enters), F.get(so_far["counts"], leaves)
        change = F.get(weights, more + 1) - F.get(weights, more) + F.coalesce(F.get(weights, less - 1) - F.get(weights, less), F.lit(0.0))
        total = so_far["total"] + F.when(enters == leaves, 0.0).otherwise(change)
        reached = (at >= WINDOW - 1) & (math.log2(WINDOW) - total / WINDOW >= limit)
        return F.struct(
            F.transform(so_far["counts"], lambda c, k: c + (k == enters).cast("int") - F.coalesce((k == leaves).cast("int"), F.lit(0))).alias("counts"),
            total.alias("total"),
            F.coalesce(so_far["first"], F.when(reached, at - WINDOW + 1)).alias("first"),
            F.when(reached, at + 1).otherwise(so_far["last"]).alias("last"))

    steps = with_value(codes, lambda codes: F.transform(codes, lambda code, i: F.struct(
        code.alias("enters"), F.get(codes, i - WINDOW).alias("leaves"), i.alias("at"))))
    nothing = F.lit(None).cast("int")
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     nothing.alias("first"), nothing.alias("last"))
    return F.aggregate(steps, start, step, lambda done: F.struct(done["first"].alias("first"), done["last"].alias("last")))


def _limit(text: Column, classes: Sequence[tuple[str, float]]) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, least in reversed(classes):
        limit = F.when(text.rlike(pattern), least).otherwise(limit)
    return limit


def find_secrets(texts: DataFrame, text_col: str = "text", into: str = "secrets",
                 classes: Sequence[tuple[str, float]] = CLASSES, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``texts`` with the column ``into``: an array of ``start, kind, end`` for each finding.

    Offsets count code points and ``end`` is exclusive.  Findings are in order
    of their start, then as in ``KINDS``; different kinds may overlap.
    The ``entropy`` span of a string runs from its first to its last window that
    reaches the limit.  ``allowed`` holds patterns of strings to leave out of
    that kind only.  Null and empty texts give an empty array, repeated rows
    stay, and a column that is already named ``into`` is replaced.
    """
    kept = [c for c in texts.columns if c.lower() != into.lower()]
    rows = texts.select(F.struct(*kept).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    patterns = dict(zip(KINDS, (ASSIGNMENT, ACCESS_KEY, HEXADECIMAL, CANDIDATE)))
    rows = rows.withColumns({k: F.regexp_extract_all("text", F.lit(p), 0) for k, p in patterns.items()})
    # Each finding ends where the texts before and between the findings, and the findings so far, end.
    rows = rows.withColumns({f"{k}_gaps": F.when(F.size(k) > 0, F.split("text", p)) for k, p in patterns.items()})

    def ends(kind: str) -> Column:
        return running_sums(F.transform(kind, lambda x, i: F.length(x) + F.length(F.get(f"{kind}_gaps", i))))

    rows = rows.withColumns({f"{k}_ends": F.when(F.size(k) > 0, ends(k)) for k in KINDS})

    def spans(rank: int, kind: str) -> Column:
        found = F.transform(kind, lambda x, i: F.struct(
            (F.get(f"{kind}_ends", i) - F.length(x)).alias("start"), F.lit(rank).alias("rank"), F.get(f"{kind}_ends", i).alias("end"), x.alias("text")))
        if kind == "assign":
            found = F.filter(found, lambda x: x["text"].rlike(LONG_ASSIGNMENT))
        if kind == "entropy":
            found = F.filter(found, lambda x: ~functools.reduce(operator.or_, (x["text"].rlike(p) for p in allowed), F.lit(False)))
            found = F.transform(found, lambda x: F.struct(
                x["start"].alias("start"), with_value(_limit(x["text"], classes), lambda limit: _random_part(x["text"], limit)).alias("part")))
            found = F.transform(F.filter(found, lambda x: x["part"]["first"].isNotNull()), lambda x: F.struct(
                (x["start"] + x["part"]["first"]).alias("start"), F.lit(rank).alias("rank"), (x["start"] + x["part"]["last"]).alias("end")))
            return found
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end")))

    every = F.sort_array(F.concat(*(spans(i, k) for i, k in enumerate(KINDS))))
    names = F.array(*map(F.lit, KINDS))
    return rows.withColumn("found", every).select("row.*", F.transform("found", lambda x: F.struct(
        x["start"].alias("start"), F.get(names, x["rank"]).alias("kind"), x["end"].alias("end"))).alias(into))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``base_sha256`` is the digest of the findings by pattern, and ``spans``
    lists these and the findings by entropy, as ``kind:start:end``.
    """
    found = find_secrets(read_table(spark, folder, "documents", ["doc_id", "text"]))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), count("entropy"))
