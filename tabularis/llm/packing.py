"""Packing of tokenized documents into training sequences, as a cutting-stock problem.

Every document is cut into full sequences and one rest.  A linear program over
patterns, combinations of rest lengths that fit a sequence, tells how often to
use each pattern; patterns are found by a knapsack priced with the program's
duals.  The rounded patterns are then dealt to the documents by their rank
within each length.  The program depends on the histogram of lengths alone, so
its size is bounded by the sequence length, whatever the number of documents.
Lengths count in units of eight tokens, rounded up: this leaves less than one
unit of padding for each piece and keeps the program small.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.operators.persist import written
from tabularis.sources import read_table

SEQUENCE_TOKENS = 1024
#: Tokens in a unit of length; divides the sequence length.
UNIT = 8
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The linear program ends once it is this close to its lower bound.
GAP = 0.002
MAX_PIVOTS = 4000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=dict(added))


def best_pattern_values(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best value for each capacity, and the item taken last (-1: none)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for c in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, c, "right")
        got = values[:fits] + best[c - lengths[:fits]]
        k = int(got.argmax())
        if got[k] > best[c - 1]:
            best[c], last[c] = got[k], k
        else:
            best[c] = best[c - 1]
    return best, last


def _pattern(last: np.ndarray, lengths: np.ndarray, capacity: int, first: int) -> np.ndarray:
    """Counts of each length in the best pattern that holds length number ``first``."""
    counts = np.zeros(len(lengths))
    counts[first] += 1
    c = capacity - lengths[first]
    while c > 0:
        if last[c] < 0:
            c -= 1
            continue
        counts[last[c]] += 1
        c -= lengths[last[c]]
    return counts


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Column generation: patterns (one per column) and how often each is used.

    Minimises the number of sequences for ``demand`` pieces of each of the
    sorted ``lengths``.  The answer is fractional.
    """
    most = capacity // lengths
    patterns, inverse, x = np.diag(most).astype(float), np.diag(1.0 / most), demand / most
    pivots = 0
    while pivots < MAX_PIVOTS:
        duals = inverse.sum(0)
        best, last = best_pattern_values(lengths, duals, capacity)
        if best[capacity] <= 1 + GAP:  # no packing needs fewer than sum(x) / best sequences
            break
        ends = duals + best[capacity - lengths]
        for first in np.argsort(-ends)[:32]:
            column = _pattern(last, lengths, capacity, first)
            if inverse.sum(0) @ column <= 1 + 1e-6:
                continue
            step = inverse @ column
            grows = step > 1e-9
            if not grows.any():
                continue
            ratio = np.where(grows, x / np.where(grows, step, 1), np.inf)
            out = int(ratio.argmin())
            x -= ratio[out] * step
            x[out] = ratio[out]
            pivot = inverse[out] / step[out]
            inverse -= np.outer(step, pivot)
            inverse[out] = pivot
            patterns[:, out] = column
            np.maximum(x, 0, out=x)
            pivots += 1
    return patterns, x


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Whole patterns that use up the histogram exactly: (times, [(length, pieces), ...]).

    The fractional answer is rounded down, then its largest fractions are used
    once more where enough pieces remain; what is left, less than one sequence
    per length, is packed largest first.
    """
    rest = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        rest[length] = n
    plan = []
    lengths = np.flatnonzero(rest[:capacity])
    if len(lengths):
        patterns, x = solve_patterns(lengths, rest[lengths].astype(float), capacity)
        whole = np.floor(x + 1e-6)
        for k in np.argsort(-(x - whole), kind="stable"):
            column = patterns[:, k].astype(np.int64)
            held = column > 0
            times = int(min(whole[k], (rest[lengths][held] // column[held]).min()))
            whole[k] = times
            rest[lengths] -= times * column
        for k in np.argsort(-(x - whole), kind="stable"):
            column = patterns[:, k].astype(np.int64)
            if x[k] > whole[k] + 0.1 and (rest[lengths] >= column).all():
                whole[k] += 1
                rest[lengths] -= column
            if whole[k]:
                plan.append((int(whole[k]), [(int(lengths[i]), int(column[i])) for i in np.flatnonzero(column)]))
    if rest[capacity]:
        plan.append((int(rest[capacity]), [(capacity, 1)]))
        rest[capacity] = 0
    while (left := np.flatnonzero(rest)).size:
        room, taken = capacity, {}
        while (fits := left[(left <= room) & (rest[left] > 0)]).size:
            n = min(int(rest[fits[-1]]), room // int(fits[-1]))
            taken[int(fits[-1])] = n
            rest[fits[-1]] -= n
            room -= n * int(fits[-1])
        # The same pattern as often as the pieces last.
        again = min(int(rest[length]) // n for length, n in taken.items())
        for length, n in taken.items():
            rest[length] -= again * n
        plan.append((1 + again, list(taken.items())))
    return plan


def _segments(plan: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first rank, pieces in a sequence, first sequence, first slot), sorted: which ranks go where."""
    rows, used, sequence = [], {}, 0
    for times, pieces in plan:
        slot = 0
        for length, n in pieces:
            rows.append((length, used.get(length, 0), n, sequence, slot))
            used[length] = used.get(length, 0) + times * n
            slot += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


PIECE = ["id", "start", "length", "ids_crc32", "doc_tokens"]


def _bigints(names: list[str]) -> str:
    return ", ".join(f"{n} bigint" for n in names)


def tokenized_pieces(docs: DataFrame, ranks: bytes, added: tuple[tuple[str, int], ...], id_col: str, text_col: str,
                     capacity: int) -> DataFrame:
    """Each document's pieces, with their length in units and their rank among such pieces of the same task."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, added))  # the vocabulary file, about 1 MB
    names = [*PIECE, "task", "units", "rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = _encoding(*shared.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity // UNIT + 1, np.int64)
        for batch in batches:
            rows = []
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encoding.encode(text.as_py() or "", allowed_special="all")
                ids = np.array([*tokens, END_OF_DOCUMENT], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    units = -(-len(piece) // UNIT)
                    rows.append((k, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, units, seen[units]))
                    seen[units] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select(F.col(id_col).cast("bigint").alias("id"), text_col).mapInArrow(run, _bigints(names))


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of every document in a sequence of ``capacity`` tokens at most.

    ``vocabulary`` is a file of byte-pair ranks; the JSON file of the same name
    beside it lists the added tokens, which are one id wherever a text holds
    them.  Each document ends in token 0,
    so that an empty or null text is one token; equal rows are packed each for
    itself, and a null id is kept.  Returns one row per piece: ``id``,
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``.  Other columns are not read; an empty table gives no row.
    """
    ranks = Path(vocabulary).read_bytes()
    tokens = json.loads(Path(vocabulary).with_suffix(".json").read_text("utf-8"))["added_tokens"]
    added = tuple((t["content"], t["id"]) for t in tokens)
    pieces = written(tokenized_pieces(docs, ranks, added, id_col, text_col, capacity), "pieces")
    counts = pieces.groupBy("task", "units").agg(F.count("*").alias("n"))
    before = Window.partitionBy("units").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("task", "units", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # One row per length in units, so `capacity / UNIT` rows at most.
    histogram = {r.units: r.n for r in counts.groupBy("units").agg(F.sum("n").alias("n")).collect()}
    segments = _segments(plan_sequences(histogram, capacity // UNIT))
    keys = (segments[:, 0] << 44) + segments[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rank = batch.column("units").to_numpy(), batch.column("rank").to_numpy()
            found = segments[np.searchsorted(keys, (units << 44) + rank, "right") - 1]
            within = rank - found[:, 1]
            sequence, slot = found[:, 3] + within // found[:, 2], found[:, 4] + within % found[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(slot)],
                                             [*PIECE, "sequence_id", "slot"])

    ranked = pieces.join(firsts, ["task", "units"]).select(*PIECE, "units", (F.col("first") + F.col("rank")).alias("rank"))
    placed = ranked.mapInArrow(place, _bigints([*PIECE, "sequence_id", "slot"]))
    # A sequence has `capacity` pieces at most.
    left_of = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*PIECE, "sequence_id", F.coalesce(F.sum("length").over(left_of), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 1024 tokens; the vocabulary is in the folder TOKENIZER_DIR names."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).withColumnRenamed("id", "doc_id")
