"""Hard negatives for contrastive training: other-class vectors nearly as close to an anchor as its own class.

Vectors are kept by columns, in blocks.  For each anchor a block is read one
group of dimensions after the other, those first in which the anchor is
largest.  What the unread dimensions can still add lies between bounds that
follow from each column's least and greatest value, so most vectors drop out
before they are read whole.  The scores of the others are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.llm.whitening import usable_vectors
from tabularis.operators.persist import written
from tabularis.sources import read_table

#: Partners for each anchor, and negatives for each of these pairs.
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of the positive's score, and at most as much.
LEAST_PERCENT = 80
#: Anchors compared with a block at once.
TILE = 4096
#: Dimensions read before the first look at the bounds; each later group is twice as long.
FIRST_DIMENSIONS = 4


def packed(rows: DataFrame) -> DataFrame:
    """``id, label, vector`` rows as blocks of one Arrow batch each, their vectors stored by columns."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, labels, cells = (x.to_numpy() for x in (batch.column(0), batch.column(1), batch.column(2).flatten()))
                by_column = np.ascontiguousarray(cells.reshape(batch.num_rows, -1).T)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "labels": [labels.tobytes()], "cells": [by_column.tobytes()]})

    blocks = rows.select("id", "label", "vector").mapInArrow(pack, "ids binary, labels binary, cells binary")
    return written(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def scan(anchor: np.ndarray, columns: np.ndarray, extremes: np.ndarray, candidates: np.ndarray,
         stays: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that stay until all dimensions are read, and their exact scores.

    ``extremes`` holds the least and the greatest value of each column.  ``stays`` gets
    the bounds of all scores that are still possible and says which to keep.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor * extremes, axis=0)[:, order]
    below, above = ends.sum(axis=1)
    scores = np.zeros(len(candidates), dtype=columns.dtype)
    at, step = 0, FIRST_DIMENSIONS
    while at < len(order) and len(candidates):
        read = order[at : at + step]
        cells = columns[read] if len(candidates) == columns.shape[1] else columns[np.ix_(read, candidates)]
        scores = scores + anchor[read] @ cells
        below, above = below - ends[0, at : at + step].sum(), above - ends[1, at : at + step].sum()
        at, step = at + step, 2 * step
        kept = stays(scores + below, scores + above)
        candidates, scores = candidates[kept], scores[kept]
    return candidates, scores


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores; of equal ones the smaller ids."""
    return np.lexsort((ids, -scores))[:count]


def _compared(blocks: DataFrame, anchors: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """The rows that ``compare`` gives for each anchor and each block of vectors.

    Blocks and tiles of anchors form a grid.  Each of its cells is a group of its
    own, so a task holds little at a time, and the work spreads evenly.  A block
    is sent once for every ``TILE`` anchors, which is little beside comparing them.
    """
    parts, tiles = max(blocks.count(), 1), anchors.count() // TILE + 1

    def of(key: str, count: int):
        return F.pmod(F.xxhash64(key), F.lit(count))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    left = blocks.select(of("block", parts).alias("part"), every(tiles).alias("tile"), "ids", "labels", "cells")
    tiled = anchors.groupBy(of("id", tiles).alias("tile")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    right = tiled.select(every(parts).alias("part"), "tile", "anchors")
    names = [x.split()[0] for x in schema.split(", ")]

    def run(vectors: pa.Table, tile: pa.Table) -> pa.Table:
        found = []
        own = [row for rows in tile["anchors"].to_pylist() for row in rows]
        for block in vectors.select(["ids", "labels", "cells"]).to_pylist() if own else []:
            ids, labels, cells = (np.frombuffer(block[c], dtype=np.int64) for c in ("ids", "labels", "cells"))
            cells = cells.reshape(-1, len(ids))
            turned = np.array([a["vector"] for a in own])
            # Doubles are exact up to 2**53, and much faster to multiply.
            if float(np.abs(cells).max()) * float(np.abs(turned).max()) * len(cells) < 2**53:
                cells, turned = cells.astype(float), turned.astype(float)
            ends = np.stack([cells.min(axis=1), cells.max(axis=1)])
            for anchor, vector in zip(own, turned):
                found += compare(anchor, ids, labels, partial(scan, vector, cells, ends))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0)] * len(names)
        return pa.table({n: pa.array(x.astype(np.int64)) for n, x in zip(names, columns)})

    grid = ("part", "tile")
    return left.groupBy(*grid).cogroup(right.groupBy(*grid)).applyInArrow(run, schema)


def _best(rows: DataFrame, groups: list[str], score: str, key: str, count: int) -> DataFrame:
    """The first ``count`` rows of each group with their ``rank``."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), key)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_of_class(blocks: DataFrame, anchors: DataFrame, count: int = POSITIVES) -> DataFrame:
    """``anchor_id, positive_id, positive_score`` of each anchor's highest-scoring other vectors with its label."""
    def compare(anchor: dict, ids: np.ndarray, labels: np.ndarray, read: Callable) -> list[tuple]:
        def stays(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return high >= np.partition(low, -count)[-count] if len(low) > count else np.ones(len(low), dtype=bool)

        found, scores = read(np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"])), stays)
        first = _first(scores, ids[found], count)
        return [(np.full(len(first), anchor["id"]), ids[found[first]], scores[first])]

    found = _compared(blocks, anchors, compare, "anchor_id bigint, positive_id bigint, positive_score bigint")
    return _best(found, ["anchor_id"], "positive_score", "positive_id", count).drop("rank")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``rows`` has ``id``, ``label`` and ``vector``, an array of integers of one
    length; scores are inner products and must fit 64 bits.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores.  For each of them the result has the ``negatives`` highest-scoring
    rows of another label that score at least ``least_percent`` of the positive
    and at most as much.  Equal scores are in order of ``id``.  Rows with a null
    take no part.  Of rows with the same id, the one with the greatest label and
    then vector counts.  A pair without such negatives has no row.
    """
    whole = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    one = whole.groupBy(F.col("id").cast("bigint").alias("id")).agg(F.max(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("v"))
    points = written(one.select("id", "v.label", "v.vector"), "vectors")
    blocks, anchors = packed(points), points.where(is_anchor)
    pairs = written(nearest_of_class(blocks, anchors, positives), "positives")
    scored = pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def compare(anchor: dict, ids: np.ndarray, labels: np.ndarray, read: Callable) -> list[tuple]:
        # The least score allowed is rounded up.  For negative numbers it exceeds the greatest one, so nothing is found.
        goals = [(p["positive_id"], -(-p["positive_score"] * least_percent // 100), p["positive_score"]) for p in anchor["positives"]]
        lowest, highest = min(least for _, least, _ in goals), max(most for *_, most in goals)
        found, scores = read(np.flatnonzero(labels != anchor["label"]), lambda low, high: (high >= lowest) & (low <= highest))
        out = []
        for positive, least, score in goals:
            within = np.flatnonzero((scores >= least) & (scores <= score))
            first = within[_first(scores[within], ids[found[within]], negatives)]
            out.append((*(np.full(len(first), x) for x in (anchor["id"], positive, score)), ids[found[first]], scores[first]))
        return out

    found = _compared(blocks, anchors.join(scored, "id"), compare,
                      "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)


def mined_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    The label of every seventh row is moved on by one, which stands for
    mislabelled rows.  Entries are rounded down to steps of 1/256.
    """
    rows = usable_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]).where("label IS NOT NULL"), "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    fixed = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    found = hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), fixed.alias("vector")), F.col("id") % 100 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
