"""Search for benchmark items in documents, allowing for edits.

A passage within ``e`` edits of an item of ``m`` characters shares at least
``m - q + 1 - q * e`` of its q-grams, on neighbouring diagonals (position in
the document minus position in the item).  Spark joins the q-grams of both
tables and counts shared ones in overlapping bands of diagonals.  Bands that
reach this bound are kept, and a banded alignment confirms or refutes each.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.persist import written
from tabularis.sources import read_table

#: Characters of a q-gram, a multiple of four.
Q = 16
#: Edits allowed for each character of an item.
EDIT_RATE = 0.05
#: Characters hashed at a time; a longer text is hashed alone.
_RUN = 1 << 20

_WHITE = "\t\n\v\f\r"
# Upper-case ASCII to lower case, all ASCII white space to one character.
_FOLD = bytes.maketrans((string.ascii_uppercase + _WHITE).encode(), (string.ascii_lowercase + " " * len(_WHITE)).encode())
# Fills up texts that are shorter than a q-gram; no character of any text.
_FILLER = "\uffff"
# Stands beside a document and equals no character.
_NO_CHARACTER = np.uint32(0xFFFFFFFF)


def _folded(text: bytes) -> str:
    return text.translate(_FOLD).decode("utf-8", "replace")


def _characters(text: str) -> np.ndarray:
    """One number for each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _grams(text: str) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from every position on."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.empty(0, "<u8")
    halves = _characters(text).astype("<u2")
    fours = np.ndarray(len(text) - 3, "<u8", halves.data, strides=(2,))
    mixed = fours[:n] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(4, Q, 4):
        mixed ^= mixed >> np.uint64(29)
        mixed += fours[k : k + n]
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def _runs(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about ``_RUN`` characters together, with the index of the first."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > _RUN:
            yield first, texts[first:k]
            first, size = k, 0
        size += len(text)
    yield first, texts[first:]


def _text_grams(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``key``, ``at`` and ``gram`` for every q-gram of the column ``text``.

    A text of fewer than ``Q`` characters without the white space around it has
    one gram, itself.  ``wanted`` holds a bit for each value of the leading bits
    of a hash; grams whose bit is not set are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_folded(t) for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
            leads = np.zeros(len(texts), np.int64)
            for k, text in enumerate(texts):
                if len(text) < Q or len(text.strip(" ")) < Q:
                    leads[k] = len(text) - len(text.lstrip(" "))
                    texts[k] = text.strip(" ").ljust(Q, _FILLER)
            for first, part in _runs(texts):
                grams = _grams("".join(part))
                starts = np.cumsum([0, *map(len, part)])
                if wanted is None:
                    at = np.arange(len(grams))
                else:
                    bit = grams >> np.uint64(38) & np.uint64(63)
                    at = np.flatnonzero(wanted[grams >> np.uint64(44)] >> bit & np.uint64(1))
                row = np.searchsorted(starts, at, "right") - 1
                inside = at + Q <= starts[row + 1]
                at, row = at[inside], row[inside]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + first)), pa.array(at - starts[row] + leads[row + first]),
                     pa.array(grams[at].view("<i8"))], ["key", "at", "gram"])

    return texts.select("key", "text").mapInArrow(run, "key bigint, at bigint, gram bigint")


def _wanted(grams: DataFrame) -> np.ndarray:
    """The bits that ``_text_grams`` looks up: 8 MB, however many grams there are."""
    words = grams.groupBy(F.shiftrightunsigned("gram", 44).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(shiftrightunsigned(gram, 38) & 63))")).alias("bits")).toArrow()
    table = np.zeros(1 << 20, "<u8")
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view("<u8")
    return table


def align(item: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Least edits that turn ``item`` into a part of ``text``, with where that part starts and ends.

    Only diagonals from 0 to ``len(text) - len(item)`` are searched, one row of
    the band after the other.  None if it takes more than ``budget`` edits.
    """
    width, one = len(text) - len(item) + 1, 1 << 32
    # Edits in the upper half, the start in the lower half, so that one minimum serves both.
    shift = np.arange(width, dtype=np.int64) * one
    row = np.arange(width, dtype=np.int64)
    far = np.int64(1) << 60
    for i, character in enumerate(item):
        changed = row + (text[i : i + width] != character) * one
        np.minimum(changed[:-1], row[1:] + one, out=changed[:-1])
        row = np.minimum.accumulate(np.minimum(changed, far) - shift) + shift
        if not i & 31 and row.min() >= (budget + 1) * one:
            return None
    best = int(row.argmin())
    edits, start = divmod(int(row[best]), one)
    return (edits, start, best + len(item)) if edits <= budget else None


def _passages(item: np.ndarray, budget: int, windows: list[dict]) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of the item in the windows of one document, given in order."""
    last_end = -1
    for window in windows:
        text, first, left = _characters(_folded(window["text"])), window["first"], max(window["first"], 0)
        right, last = left + len(text), window["last"]
        if len(text) < len(item) - budget:
            continue
        # At the start or end of a document the item may be cut short.
        before, after = min(left - first, budget), min(last - right, budget)
        found = align(item, np.r_[np.full(before, _NO_CHARACTER), text, np.full(after, _NO_CHARACTER)], budget)
        if found:
            start, end = max(left - before + found[1], left), min(left - before + found[2], right)
            # Overlapping bands find the same passage twice.
            if start >= last_end:
                last_end = end
                yield start, end, found[0]


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "start", "end", "edits"]
    for batch in batches:
        rows = [(r["doc_id"], r["item_id"], *found) for r in batch.to_pylist()
                for found in _passages(_characters(_folded(r["item_text"])), r["budget"], r["windows"])]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every benchmark item that stands in a document, up to ``EDIT_RATE`` edits a character.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the
    document) and ``edits``.  Letter case of ASCII, the kind of white space and
    white space around an item don't count as edits.  Short items allow no
    edits, and one of fewer than ``Q`` characters has to be the whole document,
    since such words stand in many texts.  Null and empty texts match nothing,
    equal rows are each reported, and an item without an id is reported as -1.
    Other columns are not read.

    Both tables may be of any size.  Grams of the documents that the benchmark
    cannot hold are dropped by a table of 8 MB before the join; texts are
    shuffled only if the bands that reach the bound are too many to broadcast.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("text <> ''")
    texts = texts.withColumn("key", F.xxhash64("text"))
    items = benchmark.select(F.coalesce(F.col(item_col).cast("bigint"), F.lit(-1)).alias("item_id"),
                             F.btrim(F.col(item_text_col), F.lit(" " + _WHITE)).alias("text")).where("text <> ''")
    size = F.length("text")
    # What the length allows and what shared q-grams can still prove.
    budget = F.greatest(F.lit(0), F.least(F.floor(size * EDIT_RATE), F.floor((size - Q) / Q)))
    items = items.select("item_id", "text", F.xxhash64("text").alias("key"), size.cast("bigint").alias("size"),
                         budget.cast("bigint").alias("budget"))
    bounds = items.select(F.col("key").alias("item"), "size", "budget").distinct()
    item_grams = written(_text_grams(items.select("key", "text").distinct())
                         .select(F.col("key").alias("item"), F.col("at").alias("position"), "gram")
                         .join(bounds, "item"), "item-grams")

    # Bands are two steps wide and start at every step, so edits never push all shared q-grams out of one.
    step = F.col("budget") + 1
    cells = (_text_grams(texts, _wanted(item_grams)).join(item_grams, "gram")
             .groupBy("key", "item", "size", "budget", F.floor((F.col("at") - F.col("position")) / step).alias("cell"))
             .agg(F.count("*").alias("shared")))
    bands = (cells.withColumn("band", F.explode(F.array("cell", F.col("cell") - 1)))
             .groupBy("key", "item", "size", "budget", "band").agg(F.sum("shared").alias("shared"))
             .where(F.col("shared") >= F.greatest(F.lit(1), F.col("size") - Q + 1 - Q * F.col("budget"))))
    regions = written(bands.groupBy("key", "item", "size", "budget")
                      .agg(F.sort_array(F.collect_list("band")).alias("bands")), "leak-regions")

    first = "band * (budget + 1) - budget"
    last = "(band + 2) * (budget + 1) + budget + size"
    windows = F.expr(f"""transform(bands, band -> named_struct('first', {first}, 'last', {last}, 'text', cast(
        substring(text, int(greatest({first}, 0) + 1), int({last} - greatest({first}, 0))) as binary)))""")
    known = items.select(F.col("key").alias("item"), "item_id", F.col("text").cast("binary").alias("item_text"))
    found = (texts.join(regions, "key").select("doc_id", "item", "budget", windows.alias("windows"))
             .join(known, "item").select("doc_id", "item_id", "item_text", "budget", "windows"))
    return found.mapInArrow(_confirm, "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark"))
