"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles.  Fingerprints that differ in few bits are linked, and the connected
components of the links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.llm.components import connected_components
from tabularis.operators.persist import written
from tabularis.sources import read_table

HASH_SEED = 42
BITS = 64
#: Fingerprints compared at once: a tile pair takes 8 MB for its differences.
TILE = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of ``text``; 0 when it has no word.

    A-Z are lower-cased, words are runs of characters other than ASCII white
    space, and a text with fewer words than a shingle counts as one shingle.
    Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed bigint) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), "<u8", len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("<i8"))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, fingerprint bigint")


def _close(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two tiles whose fingerprints differ in ``radius`` bits at most."""
    return np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)


def linked_in_bucket(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among distinct fingerprints ``values``.

    Values are sorted by their number of ones and cut into tiles.  Two tiles
    are compared only if their numbers of ones come within ``radius`` of each
    other, since every differing bit changes that number by one.  Returns
    (fingerprint, linked fingerprint) pairs, fewer than there are values.
    """
    values = values[np.argsort(np.bitwise_count(values), kind="stable")]
    ones = np.bitwise_count(values).astype(int)
    root = np.arange(len(values))
    for i in range(0, len(values), TILE):
        for j in range(i, len(values), TILE):
            if ones[j] - ones[min(i + TILE, len(values)) - 1] > radius:
                break
            a, b = _close(values[i : i + TILE], values[j : j + TILE], radius)
            a, b = a + i, b + j
            while (apart := root[a] != root[b]).any():
                a, b = a[apart], b[apart]
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
    other = root != np.arange(len(values))
    return values[other], values[root[other]]


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` blocks.  Two fingerprints within
    the radius agree on two blocks at least, so each is sent to one bucket per
    pair of blocks and compared exactly with the others there.  Buckets are cut
    further by the number of ones: bands are wider than the radius, so a link
    joins the same or adjacent bands.  A bucket holds distinct fingerprints
    that agree on two blocks and nearly on their number of ones; copies of a
    document are one fingerprint and never crowd it.
    """
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND((1 << (edges[i + 1] - edges[i])) - 1)
            for i in range(blocks)]
    band = F.floor(F.bit_count("fingerprint") / (radius + 1))
    keys = [F.struct(F.lit(n).alias("t"), part[i].alias("x"), part[j].alias("y"))
            for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    placed = (
        distinct.select("fingerprint", band.alias("own"), F.explode(F.array(*keys)).alias("key"))
        .select("fingerprint", F.explode(F.array("own", F.col("own") + 1)).alias("band"), "key")
        .select(F.xxhash64("key", "band").alias("bucket"), "fingerprint")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_bucket, rest_value = np.empty(0, "<i8"), np.empty(0, "<i8")
        for batch in _with_end(batches):
            if batch is None:
                bucket, value, done = rest_bucket, rest_value, True
            else:
                bucket = np.concatenate([rest_bucket, batch.column(0).to_numpy()])
                value, done = np.concatenate([rest_value, batch.column(1).to_numpy()]), False
            if not len(bucket):
                continue
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            ends = np.r_[starts[1:], len(bucket)]
            if not done:  # the last bucket may go on in the next batch
                rest_bucket, rest_value = bucket[starts[-1] :], value[starts[-1] :]
                starts, ends = starts[:-1], ends[:-1]
            many = ends - starts > 1
            for s, e in zip(starts[many], ends[many]):
                a, b = linked_in_bucket(value[s:e].view("<u8"), radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view("<i8")), pa.array(b.view("<i8"))], ["a", "b"])

    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a bigint, b bigint")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per row of ``docs``: ``id``, ``fingerprint`` (signed
    bigint) and ``component``, the smallest id of the documents that links of
    up to ``radius`` differing bits reach.  Empty and null texts share
    fingerprint 0 and are linked like any other; a null id is kept, and never
    names a component unless all its ids are null.  An empty table gives an
    empty result, and other columns of ``docs`` are not read.
    """
    marked = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    star = connected_components(close_fingerprints(distinct, radius))
    rooted = distinct.join(star, distinct.fingerprint == star.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    classes = rooted.join(named, "root").select("fingerprint", "component")
    return marked.join(classes, "fingerprint").select("id", "fingerprint", "component")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document, with 3-word shingles and 2 bits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
