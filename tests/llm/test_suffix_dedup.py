"""Repeated passages against a brute-force search."""

import random

from tabularis.llm.suffix_dedup import FRESH, LENGTH, MIXED, _Chunk, front_code, merge_runs, remove_repeats


def brute(docs):
    seen, out = {}, {}
    data = [(k, (t or "").encode()) for k, t in docs]
    for k, d in data:
        for i in range(len(d) - LENGTH + 1):
            s = d[i : i + LENGTH]
            seen[s] = min(seen.get(s, k), k)
    for k, d in data:
        gone = [False] * len(d)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] < k:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        out[k] = (bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans)
    return out


def test_same_as_brute_force(spark):
    rng = random.Random(5)
    words = ["the", "über", "of", "tion", "ing", "ea", "x", "\n", "été"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passages = [text(30) for _ in range(6)]
    docs = [(k, " ".join([text(rng.randrange(20)), rng.choice(passages)[rng.randrange(9):], text(rng.randrange(40))]))
            for k in range(150)]
    docs += [(200, "it " * 400), (201, "it " * 300), (202, None), (203, ""), (204, "short"), (205, docs[3][1]),
             (206, "a" * 49), (207, "a" * 50), (208, "b" + "a" * 50), (-5, docs[7][1]), (209, "\0" * 120), (210, "\0" * 60)]
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    got = {r.id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(frame).collect()}
    assert got == brute(docs)


def test_empty_table_and_null_id(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    rows = [(None, "q" * 60), (1, "q" * 60)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.id, r.n_removed) for r in got} == {(None, 60), (1, 0)}


def test_merge_keeps_order():
    import numpy as np

    rng = random.Random(1)
    runs = [sorted({bytes(rng.choices(b"ab", k=8)) + b"c" * (LENGTH - 8) for _ in range(rng.randrange(1, 60))}) for _ in range(5)]
    coded = []
    for run in runs:
        shared, rest = front_code(np.array([list(s) for s in run], np.uint8))
        coded.append((shared.tobytes(), rest))
    heads, merged, last = [iter(r) for r in runs], [], None
    for k, equal in merge_runs(coded):
        merged.append(next(heads[k]))
        assert equal == (merged[-1] == last)
        last = merged[-1]
    assert merged == sorted(s for r in runs for s in r)


def test_later_steps_take_up_a_settled_chunk_without_its_blocks(monkeypatch):
    import numpy as np

    passage = bytes(random.Random(5).choices(range(97, 123), k=400))  # made-up letters
    text, ends = passage + passage, np.array([400, 800], "<i8").tobytes()
    first = _Chunk(np.array([1, 2], "<i8").tobytes(), ends, text, 1)
    first.find_blocks()
    state = np.full(len(first.asked), FRESH, np.uint8)
    state[::3] = MIXED
    settled = first.settle([{"part": 0, "data": state.tobytes()}])
    mixed = {(int(first.doc[b]), at) for b in np.flatnonzero((state[first.number] == MIXED) & (first.doc == 1))
             for at in range(first.first[b], first.last[b] + 1)}

    monkeypatch.setattr(_Chunk, "find_blocks", None)
    again = _Chunk(np.array([1, 2], "<i8").tobytes(), ends, text, 1)
    again.resume(settled)
    assert mixed and set(zip(again.at_doc.tolist(), again.at.tolist())) == mixed
    again.pick([{"part": 0, "data": bytes(len(again.new))}])
    assert again.removed([]).tolist() == [False] * 400 + [True] * 400
