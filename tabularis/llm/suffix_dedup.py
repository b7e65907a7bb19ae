"""Removal of passages that an earlier document holds, by merging sorted suffixes.

Every position of a text begins a suffix, compared here over its first
``LENGTH`` bytes.  Those bytes are removed if a document with a smaller id has
a suffix that begins with them.

1. Neighbouring suffixes that share the least hash of their inner q-grams form
   a block.  Equal suffixes always lie in blocks with equal least hashes, so the
   exchange of two hashes per block settles nearly all suffixes: blocks without
   a partner hold no repeat, blocks that equal one of an earlier document are
   repeated whole.
2. Of the suffixes in the other blocks, those whose own hash occurs in one
   document only are set aside.
3. The suffixes that are left are sorted in runs, front-coded and
   exchanged.  A loser tree merges the runs; it keeps for each suffix how much
   it shares with the last winner, so known prefixes are never compared again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.llm.textbytes import text_bytes, words8
from tabularis.operators.persist import scratch_folder, written
from tabularis.sources import read_table

LENGTH = 50
#: Bytes of the q-grams whose least hash a block shares.
GRAM = 24
WINDOW = LENGTH - GRAM + 1
#: Bytes of text in a chunk; a longer document is a chunk of its own.
CHUNK_BYTES = 4 << 20
CACHED_BYTES = 128 << 10
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

# What is known of a block or suffix: no earlier document has it, one has it whole, or its suffixes must be compared.
FRESH, REPEATED, MIXED = 0, 1, 2
#: Stands for a part in rows that stay with their chunk.
SETTLED = -1


def hashes(data: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from the positions ``at`` on, or from every position."""
    words, n = words8(data), max(0, len(data) - length + 1)
    part = (lambda k: words[at + k]) if at is not None else (lambda k: words[k : k + n])
    if not (n if at is None else len(at)):
        return np.empty(0, "<u8")
    out = part(0).copy()
    for k in [*range(8, length - 8, 8), length - 8]:
        out *= _MIX
        out ^= out >> np.uint64(29)
        out += part(k)
    out *= _MIX2
    out ^= out >> np.uint64(32)
    out *= _MIX
    return out


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    out, size = values, 1
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[: len(out) - (width - size)], out[width - size :]) if size < width else out


def blocks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last suffix, least hash, content hash and document number of each block.

    Some documents at a time, so that the work stays in the processor's cache.
    """
    found, row = [], 0
    while row < len(starts) - 1:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + CACHED_BYTES, "right")) - 1)
        first, last, least, content, doc = _blocks(data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])
        found.append((first + starts[row], last + starts[row], least, content, doc + row))
        row = end
    return tuple(np.concatenate(c) for c in zip(*found))


def _blocks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, "<u8"),) * 2 + (np.empty(0, np.int64),)
    least = least_in_window(hashes(data, GRAM), WINDOW)
    inside = np.zeros(len(data) + 1, bool)
    for a, b in zip(starts[:-1], starts[1:]):
        inside[a : max(a, b - LENGTH + 1)] = True
    inside = inside[:n]
    change = np.ones(n, bool)
    change[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    change[starts[:-1][starts[:-1] < n]] = True
    first = np.flatnonzero(change & inside)
    stops = np.flatnonzero(np.r_[change | ~inside, True])
    last = stops[np.searchsorted(stops, first, "right")] - 1
    # Periodic text repeats its least hash; longer blocks are cut so that two suffixes cover them.
    parts = (last - first) // WINDOW + 1
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    last = np.minimum(np.repeat(first, parts) + (within + 1) * WINDOW - 1, np.repeat(last, parts))
    first = np.repeat(first, parts) + within * WINDOW
    content = (hashes(data, LENGTH, first) * _MIX) ^ (hashes(data, LENGTH, last) + (last - first).astype("<u8"))
    return first, last, least[first], content, np.searchsorted(starts, first, "right") - 1


def _pack(*columns: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(c).tobytes() for c in columns)


def _pack_ids(ids: np.ndarray) -> bytes:
    """Ids as distances from the smallest, in four bytes if they fit."""
    low = ids.min()
    far = (ids.astype("<u8") - low.astype("<u8"))
    return (far if far.max() >> np.uint64(32) else far.astype("<u4")).tobytes() + low.tobytes()


def _unpack_ids(data: bytes, n: int) -> np.ndarray:
    width = (len(data) - 8) // n
    far = np.frombuffer(data, f"<u{width}", n).astype("<u8")
    return (far + np.frombuffer(data, "<u8", 1, len(data) - 8)).view("<i8")


def _local_first(keys: tuple[np.ndarray, ...], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the smallest document of each distinct key, in key order, and the key number of every row."""
    order = np.lexsort((doc, *keys[::-1]))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _split(hashed: np.ndarray, parts: int) -> np.ndarray:
    return (hashed >> np.uint64(40)) % np.uint64(parts)


def settle_blocks(least: np.ndarray, content: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """State of each block among all with the same hashes: the smallest document's block is not a repeat."""
    firsts, number = _local_first((least, content), doc)
    state = np.where(doc > doc[firsts][number], REPEATED, FRESH).astype(np.uint8)
    same = np.zeros(len(firsts), bool)  # distinct blocks with a common least hash
    equal = least[firsts][1:] == least[firsts][:-1]
    same[1:] |= equal
    same[:-1] |= equal
    state[same[number] & (state == FRESH)] = MIXED
    return state


def front_code(suffixes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Sorted rows of bytes as the length each shares with the row before, and the bytes after it."""
    differs = suffixes[1:] != suffixes[:-1]
    shared = np.zeros(len(suffixes), np.uint8)
    shared[1:] = np.where(differs.any(1), differs.argmax(1), suffixes.shape[1])
    return shared, suffixes[np.arange(suffixes.shape[1]) >= shared[:, None]].tobytes()


def _run(shared: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """A front-coded run's suffixes with the length each shares with the one before."""
    at, suffix = 0, b""
    for known in shared:
        end = at + LENGTH - known
        suffix = suffix[:known] + rest[at:end]
        at = end
        yield known, suffix


def merge_runs(runs: list[tuple[bytes, bytes]]) -> Iterator[tuple[int, bool]]:
    """Merge front-coded runs: the run of each suffix in order, and whether it equals the one before.

    A loser tree whose nodes hold the length that the loser shares with the
    winner that beat it.  Of two suffixes that are both greater than the last
    winner, the one that shares more with it is smaller; only equal lengths
    need a comparison, which begins behind them.
    """
    size = 1
    while size < len(runs):
        size *= 2
    sources = [_run(*run) for run in runs]
    ended = (-1, b"", -1)
    heads = [(*next(s, (-1, b"")), k) for k, s in enumerate(sources)] + [ended] * (size - len(runs))
    losers = [ended] * size

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser, each with the length it shares with what beat it."""
        known, other = a[0], b[0]
        if known != other:
            return (a, b) if known > other else (b, a)
        if known < 0:
            return a, b
        x, y = a[1], b[1]
        if x[known:] == y[known:]:
            return a, (LENGTH, y, b[2])
        while x[known] == y[known]:
            known += 1
        return (a, (known, y, b[2])) if x[known] < y[known] else (b, (known, x, a[2]))

    # The first round knows no last winner: all begin with nothing in common.
    level = [(min(h[0], 0), h[1], h[2]) for h in heads]
    base = size
    while len(level) > 1:
        base //= 2
        pairs = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[base : base + len(pairs)] = [loser for _, loser in pairs]
        level = [winner for winner, _ in pairs]
    winner = level[0]
    while winner[0] >= 0:
        k = winner[2]
        yield k, winner[0] == LENGTH
        known, suffix = next(sources[k], (-1, b""))
        winner = (known, suffix, k)
        node = (size + k) // 2
        while node:
            other = losers[node]
            if other[0] > winner[0]:
                losers[node], winner = winner, other
            elif other[0] == winner[0]:
                winner, losers[node] = play(winner, other)
            node //= 2


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """Rows (part, chunk, data), sorted by part, as one list for each part."""
    part, chunks, data = None, [], []
    for batch in batches:
        for p, c, d in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if p != part and chunks:
                yield part, chunks, data
                chunks, data = [], []
            part = p
            chunks.append(c)
            data.append(d)
    if chunks:
        yield part, chunks, data


EXCHANGE = "part bigint, chunk bigint, data binary"


def _rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    part, chunk, data = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(chunk, pa.int64()), pa.array(data, pa.binary())],
                                      ["part", "chunk", "data"])


def _settle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, chunks, data in _grouped(batches):
        sizes = [int.from_bytes(d[:8], "little") for d in data]
        content = np.concatenate([np.frombuffer(d, "<u8", n, 8) for d, n in zip(data, sizes)])
        least = np.concatenate([np.frombuffer(d, "<u4", n, 8 + 8 * n) for d, n in zip(data, sizes)])
        doc = np.concatenate([_unpack_ids(d[8 + 12 * n :], n) for d, n in zip(data, sizes)])
        state = settle_blocks(least, content, doc)
        yield _rows([(part, c, s.tobytes()) for c, s in zip(chunks, np.split(state, np.cumsum(sizes)[:-1]))])


def _settle_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which suffix hashes more than one document has; the lowest bit says so within a chunk."""
    for part, chunks, data in _grouped(batches):
        values = [np.frombuffer(d, "<u4") for d in data]
        every = np.concatenate(values)
        _, number, times = np.unique(every >> 1, return_inverse=True, return_counts=True)
        several = (times > 1) | (np.bincount(number, every & 1) > 0)
        state = several[number].astype(np.uint8)
        yield _rows([(part, c, s.tobytes()) for c, s in zip(chunks, np.split(state, np.cumsum([len(v) for v in values])[:-1]))])


def _settle_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, chunks, data in _grouped(batches):
        sizes = [int.from_bytes(d[:8], "little") for d in data]
        docs = [np.frombuffer(d, "<i8", n, 8).tolist() for d, n in zip(data, sizes)]
        runs = [(d[8 + 8 * n : 8 + 9 * n], d[8 + 9 * n :]) for d, n in zip(data, sizes)]
        state, at = [bytearray(n) for n in sizes], [0] * len(sizes)
        group: list[tuple[int, int]] = []

        def close():
            if len(group) > 1:
                first = min(docs[k][i] for k, i in group)
                for k, i in group:
                    state[k][i] = docs[k][i] > first

        for k, equal in merge_runs(runs):
            if not equal:
                close()
                group.clear()
            group.append((k, at[k]))
            at[k] += 1
        close()
        yield _rows([(part, c, bytes(s)) for c, s in zip(chunks, state)])


class _Chunk:
    """The texts of a chunk, and the suffixes that must be compared."""

    def __init__(self, ids: bytes, ends: bytes, text: bytes, parts: int):
        self.ids, self.parts = np.frombuffer(ids, "<i8"), parts
        self.starts = np.r_[0, np.frombuffer(ends, "<i8")]
        self.data = np.frombuffer(text, np.uint8)

    def find_blocks(self) -> None:
        self.first, self.last, self.least, self.content, row = blocks(self.data, self.starts)
        self.doc = self.ids[row]
        self.part = _split(self.least, self.parts)
        self.asked, self.number = _local_first((self.part, self.least, self.content), self.doc)

    def block_rows(self, chunk: int) -> list[tuple[int, int, bytes]]:
        """One row for each part: the hashes and smallest document of its distinct blocks."""
        self.find_blocks()
        return [(int(self.part[rows[0]]), chunk, len(rows).to_bytes(8, "little")
                 + _pack(self.content[rows], self.least[rows].astype("<u4")) + _pack_ids(self.doc[rows]))
                for rows in _by_part(self.asked, self.part)]

    def settle(self, answers: list[dict]) -> bytes:
        """What the state of the blocks leaves to do, for :meth:`resume`: blocks are found no more after this.

        Where bytes that are repeated with their whole block begin and end, and
        the first suffix and size of each mixed block.
        """
        self.find_blocks()
        state = _told(answers, self.doc, self.asked, self.number)
        whole, held = state == REPEATED, state == MIXED
        edges = np.flatnonzero(np.diff(_covered(len(self.data), self.first[whole], self.last[whole] + LENGTH), prepend=False))
        size = (self.last - self.first + 1)[held]
        return len(edges).to_bytes(8, "little") + _pack(edges.astype("<i8"), self.first[held].astype("<i8"), size.astype(np.uint8))

    def resume(self, settled: bytes) -> None:
        """Take in what :meth:`settle` gave, and hash the suffixes of the mixed blocks."""
        n = int.from_bytes(settled[:8], "little")
        held = (len(settled) - 8 - 8 * n) // 9
        self.edges = np.frombuffer(settled, "<i8", n, 8)
        first = np.frombuffer(settled, "<i8", held, 8 + 8 * n)
        size = np.frombuffer(settled, np.uint8, held, 8 + 8 * (n + held)).astype(np.int64)
        self.at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        self.at_doc = np.repeat(self.ids[np.searchsorted(self.starts, first, "right") - 1], size)
        self.at_hash = hashes(self.data, LENGTH, self.at)
        order = np.argsort(self.at_hash % np.uint64(self.parts) << np.uint64(48) | self.at_hash >> np.uint64(16), kind="stable")
        self.at, self.at_doc, self.at_hash = self.at[order], self.at_doc[order], self.at_hash[order]
        self.at_part = self.at_hash % np.uint64(self.parts)
        self.new = np.flatnonzero(np.r_[True, self.at_hash[1:] != self.at_hash[:-1]]) if len(order) else order

    def settled_rows(self, chunk: int, answers: list[dict]) -> list[tuple[int, int, bytes]]:
        """What :meth:`settle` gives as part ``SETTLED``, and the rows of :meth:`hash_rows`."""
        settled = self.settle(answers)
        self.resume(settled)
        return [(SETTLED, chunk, settled), *self.hash_rows(chunk)]

    def hash_rows(self, chunk: int) -> list[tuple[int, int, bytes]]:
        """One row for each part: 31 bits of each distinct hash, and whether several documents here have it."""
        if not len(self.new):
            return []
        several = np.maximum.reduceat(self.at_doc, self.new) > np.minimum.reduceat(self.at_doc, self.new)
        value = (self.at_hash[self.new] >> np.uint64(16)).astype("<u4") << 1 | several
        own = self.at_part[self.new]
        cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
        return [(int(p[0]), chunk, v.astype("<u4").tobytes()) for p, v in zip(np.split(own, cuts), np.split(value, cuts))]

    def pick(self, answers: list[dict]) -> None:
        """Keep the suffixes whose hash several documents have, and sort them."""
        if len(self.new):
            kept = np.repeat(_joined(answers), np.diff(np.r_[self.new, len(self.at)])) == 1
            self.at, self.at_doc, self.at_part = self.at[kept], self.at_doc[kept], self.at_part[kept]
        words = words8(self.data)
        columns = [words[self.at + k].byteswap() for k in (*range(0, LENGTH - 8, 8), LENGTH - 8)] if len(self.at) else []
        self.sorted, self.at_number = _local_first((self.at_part, *columns), self.at_doc)

    def suffix_rows(self, chunk: int) -> list[tuple[int, int, bytes]]:
        """One row for each part: a front-coded run of its distinct suffixes with their smallest document."""
        out = []
        for rows in _by_part(self.sorted, self.at_part):
            shared, rest = front_code(self.data[self.at[rows][:, None] + np.arange(LENGTH)])
            out.append((int(self.at_part[rows[0]]), chunk,
                        len(rows).to_bytes(8, "little") + _pack(self.at_doc[rows], shared) + rest))
        return out

    def removed(self, answers: list[dict]) -> np.ndarray:
        """Which bytes an earlier document holds."""
        again = self.at[_told(answers, self.at_doc, self.sorted, self.at_number) == REPEATED]
        ends = np.r_[self.edges[1::2], len(self.data)][: len(self.edges[::2])]
        return _covered(len(self.data), np.r_[self.edges[::2], again], np.r_[ends, again + LENGTH])


def _covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` bytes lie between a start and its end."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change[:-1]) > 0


def _by_part(rows: np.ndarray, part: np.ndarray) -> list[np.ndarray]:
    """``rows``, which are in the order of their part, cut where it changes."""
    own = part[rows]
    return [r for r in np.split(rows, np.flatnonzero(own[1:] != own[:-1]) + 1) if len(r)]


def _told(answers: list[dict], doc: np.ndarray, asked: np.ndarray, number: np.ndarray) -> np.ndarray:
    """State of every row from those asked about; a copy in a later document of the chunk is a repeat too."""
    return np.where(doc > doc[asked][number], REPEATED, _joined(answers)[number])


def _joined(answers: list[dict] | None) -> np.ndarray:
    return np.frombuffer(b"".join(a["data"] for a in sorted(answers or [], key=lambda a: a["part"])), np.uint8)


def _chunked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts of about ``CHUNK_BYTES`` in a row; a null id counts as the largest."""
    names = ["chunk", "ids", "ends", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).fill_null(np.iinfo(np.int64).max).to_numpy()
            data, starts = text_bytes(batch.column(1))
            at = 0
            while at < len(ids):
                end = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES, "right")) - 1)
                row = [chunk, ids[at:end].tobytes(), (starts[at + 1 : end + 1] - starts[at]).tobytes(),
                       data[starts[at] : starts[end]].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names)
                chunk, at = chunk + 1, end

    rows = docs.select(F.col(id_col).cast("bigint"), text_col)
    return rows.mapInArrow(run, "chunk bigint, ids binary, ends binary, text binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every byte within ``LENGTH`` bytes that a document with a smaller id holds too.

    Returns for each row ``id``, ``kept`` (the remaining bytes, which need not
    be valid UTF-8), ``n_bytes``, ``n_removed`` and ``n_spans``.  Texts are
    compared as they were given, not as they are left.  A null text is empty,
    equal ids never count as earlier, rows with a null id come last, and an
    empty table gives no row.
    """
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    parts = 64 + size // (32 << 20)
    # Kept by chunk, so that answers are sent to the texts and the texts stay where they are.
    name = f"chunks_{uuid.uuid4().hex}"
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (128 << 20))
    _chunked(docs, id_col, text_col).write.bucketBy(buckets, "chunk").options(
        path=scratch_folder(spark, "chunks"), compression="zstd").saveAsTable(name)
    chunks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the catalogue's entry only; the files stay

    def chunk_of(row: dict) -> _Chunk:
        """The chunk with all that is known of it at this step."""
        chunk = _Chunk(row["ids"], row["ends"], row["text"], parts)
        if "settled" in row:
            chunk.resume(row["settled"])
        if "hashes" in row:
            chunk.pick(row["hashes"])
        return chunk

    def asking(rows) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _each(batches):
                yield _rows(rows(chunk_of(row), row))
        return run

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            chunk = chunk_of(row)
            gone = chunk.removed(row["suffixes"])
            out = []
            for k, a, b in zip(chunk.ids.tolist(), chunk.starts[:-1], chunk.starts[1:]):
                away = gone[a:b]
                spans = int(away[:1].sum()) + int((away[1:] & ~away[:-1]).sum())
                out.append((None if k == np.iinfo(np.int64).max else k, chunk.data[a:b][~away].tobytes(), int(b - a),
                            int(away.sum()), spans))
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    def answered(known: DataFrame, questions: DataFrame, settle, column: str) -> DataFrame:
        """Bring the questions of all chunks about a part together, and add the answers as ``column``."""
        sent = questions.repartition("part").sortWithinPartitions("part")
        answers = written(sent.mapInArrow(settle, EXCHANGE), column)
        own = answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "data")).alias(column))
        return known.join(own, "chunk", "left")

    asked = chunks.mapInArrow(asking(lambda c, row: c.block_rows(row["chunk"])), EXCHANGE)
    known = answered(chunks, asked, _settle_blocks, "blocks")
    # Written, since finding the blocks is most of the work and all later steps need what came of it.
    asked = written(known.mapInArrow(asking(lambda c, row: c.settled_rows(row["chunk"], row["blocks"])), EXCHANGE), "settled")
    settled = asked.where(F.col("part") == SETTLED).select("chunk", F.col("data").alias("settled"))
    known = answered(chunks.join(settled, "chunk"), asked.where(F.col("part") != SETTLED), _settle_hashes, "hashes")
    asked = known.mapInArrow(asking(lambda c, row: c.suffix_rows(row["chunk"])), EXCHANGE)
    known = answered(known, asked, _settle_suffixes, "suffixes")
    return known.mapInArrow(cut, "id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, so that one chunk's texts are in memory twice at most."""
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
