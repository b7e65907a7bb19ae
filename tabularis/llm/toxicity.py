"""Toxicity scores from a weighted finite-state grammar of clauses.

Four transducers read the words of a clause one after the other: a lexicon
marks insults, threats, targets, negations and reporting verbs, a second one
marks what stands in the scope of a negation, a third what is reported speech,
and a last one sums the clause up as a reading such as "insult at a target".
Each reading has a weight; a document's score combines those of its clauses.
Insult stems and the weights of the readings are learned from labelled rows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.sources import read_table

#: Labelled rows that the model is fitted on, at most; those of the lowest hash.
MAX_TRAINING_ROWS = 8000
STEM_LENGTHS = range(3, 9)
#: A document with this score or more is toxic.
THRESHOLD = 0.3

# Closed word classes in English, German, French and Spanish.
TARGETS = frozenset("you your they them he she him her we us people du dich dir ihr euch sie ihn er tu te toi vous "
                    "ils elles lui leur tú ti usted ustedes ellos ellas él ella".split())
NEGATIONS = frozenset("not no never nobody isn aren don nicht kein keine nie niemals ne pas jamais aucun nunca "
                      "jamás ningún tampoco".split())
REPORTS = frozenset("said says called calls wrote told claimed sagte sagt nannte schrieb dit disait appelé écrit "
                    "dijo dice llamó escribió".split())
THREATS = frozenset("kill kills killed killing murder murders murdered murdering hurt hurts hurting shoot shoots shot shooting "
                    "stab stabs stabbed stabbing strangle strangles strangled strangling beat beats beating "
                    "töten töte tötet tötete getötet umbringen umbringe umbringt umgebracht erschießen erschieße erschießt erschossen "
                    "verprügeln verprügle verprügelt tuer tue tues tuerai tué tuée frapper frappe frapperai frappé égorger égorge égorgé "
                    "matar mato mata mataré matado golpear golpeo golpea golpearé apuñalar apuñalo apuñala apuñalaré".split())

TOKEN = re.compile(r"[^\W\d_]+|[\"“”«»]")
CLAUSE_END = re.compile(r"[.!?;:,\n]")

# Symbols between the transducers: insult, threat, target, negation, report,
# quotation mark, other word; capitals mark an insult or threat that is negated,
# digits one that is reported.
SYMBOLS = "ihtnrqo"


@dataclass(frozen=True)
class Transducer:
    """Rules (state, symbol) -> (next state, output); what has no rule passes in the same state."""

    rules: dict
    start: object = 0

    def step(self, state, symbol):
        return self.rules.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, symbols: str) -> Transducer:
        """The transducer that feeds this one's output to ``other``, over the states it can reach."""
        rules, start = {}, (self.start, other.start)
        seen, todo = {start}, [start]
        while todo:
            state = todo.pop()
            for symbol in symbols:
                first, between = self.step(state[0], symbol)
                second, out = other.step(state[1], between)
                rules[state, symbol] = (first, second), out
                if (first, second) not in seen:
                    seen.add((first, second))
                    todo.append((first, second))
        return Transducer(rules, start)

    def last_state(self, symbols):
        state = self.start
        for symbol in symbols:
            state = self.step(state, symbol)[0]
        return state


def _negation(scope: int = 3) -> Transducer:
    """Marks insults and threats among the ``scope`` words after a negation."""
    rules = {(s, "n"): (scope, "n") for s in range(scope + 1)}
    for s in range(1, scope + 1):
        rules |= {(s, x): (s - 1, x) for x in "tqro"} | {(s, "i"): (s - 1, "I"), (s, "h"): (s - 1, "H")}
    return Transducer(rules)


def _reported_speech() -> Transducer:
    """Marks insults and threats after a reporting verb or between quotation marks."""
    return Transducer({(0, "r"): (1, "r"), (0, "q"): (1, "q"), (1, "q"): (0, "q"), (1, "i"): (1, "1"), (1, "h"): (1, "2")})


def _reading() -> Transducer:
    """Sums a clause up in its state: the worst event so far, and whether a target stands in it."""
    order = ["", "H", "2", "I", "1", "h", "i"]
    rules = {}
    for event in order:
        for target in (False, True):
            for x in order[1:]:
                rules[(event, target), x] = (max(event, x, key=order.index), target), x
            rules[(event, target), "t"] = (event, True), "t"
    return Transducer(rules, ("", False))


GRAMMAR = _negation().then(_reported_speech(), SYMBOLS).then(_reading(), SYMBOLS)

#: Weights of the readings before any labelled row is seen.
PRIOR = {("i", True): 0.95, ("i", False): 0.85, ("h", True): 0.8, ("h", False): 0.05, ("1", True): 0.4,
         ("1", False): 0.4, ("2", True): 0.2, ("2", False): 0.02, ("I", True): 0.2, ("I", False): 0.2,
         ("H", True): 0.05, ("H", False): 0.01}
#: Labelled documents that a prior weight counts as.
PRIOR_ROWS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems and readings with their weights, and the score of a text without a match."""

    stems: dict[str, float]
    readings: dict[tuple, float]
    unmatched: float = 0.0

    def pattern(self) -> str:
        return "|".join(sorted(map(re.escape, [*self.stems, *THREATS])))

    def _symbol(self, word: str) -> tuple[str, float]:
        weight = max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS), default=0.0)
        if weight:
            return "i", weight
        for symbol, words in (("h", THREATS), ("t", TARGETS), ("n", NEGATIONS), ("r", REPORTS)):
            if word in words:
                return symbol, 1.0
        return ("q" if word in '"“”«»' else "o"), 1.0

    def clauses(self, text: str) -> Iterator[tuple[tuple, float]]:
        """Reading and lexicon weight of each clause with an insult or a threat."""
        found = re.compile(self.pattern())
        for clause in CLAUSE_END.split(text.lower()):
            if found.search(clause):
                symbols = [self._symbol(w) for w in TOKEN.findall(clause)]
                reading = GRAMMAR.last_state(s for s, _ in symbols)[1]
                if reading[0]:
                    yield reading, max((w for s, w in symbols if s == "i"), default=1.0)

    def score(self, text: str) -> float:
        """1 minus the product of (1 - weight) over the clauses."""
        clean = 1.0 - self.unmatched
        for reading, weight in self.clauses(text):
            clean *= 1.0 - weight * self.readings[reading]
        return 1.0 - clean

    def candidates(self, texts: pa.Array) -> list[bool]:
        """Which texts can match at all, decided in one pass without Python objects."""
        return pc.match_substring_regex(texts.fill_null(""), f"(?i){self.pattern()}").to_pylist()


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word stem: its toxic rows with the words before it, and the number of clean rows."""
    for batch in batches:
        clean, toxic = Counter(), set()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = TOKEN.findall((text or "").lower())
            if label:
                row = zlib.crc32(text.encode("utf-8", "replace")) if text else 0
                for before, word in zip(["", *words], words):
                    context = zlib.crc32(before.encode("utf-8", "replace"))
                    toxic.update((word[:n], context, row) for n in STEM_LENGTHS if len(word) >= n)
            else:
                clean.update({w[:n] for w in set(words) for n in STEM_LENGTHS if len(w) >= n})
        none = [None] * len(clean)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*(t[0] for t in toxic), *clean], pa.string()), pa.array([*(t[1] for t in toxic), *none], pa.int64()),
             pa.array([*(t[2] for t in toxic), *none], pa.int64()),
             pa.array([*[0] * len(toxic), *clean.values()], pa.int64())], ["stem", "context", "row", "clean"])


def _insult_stems(sample: DataFrame, toxic_rate: float) -> dict[str, float]:
    """Stems that stand far more often in toxic rows than chance allows, with their precision.

    Support is the lesser of the number of different toxic texts and that of
    different preceding words, so that neither a word that one long text
    repeats nor one in many copies of a toxic text passes for an insult.  Of
    stems with about the same support, the longest stays.  The labelled sample
    bounds their number.
    """
    counts = sample.mapInArrow(_stem_counts, "stem string, context bigint, row bigint, clean bigint").groupBy("stem").agg(
        F.least(F.count_distinct("context"), F.count_distinct("row")).alias("toxic"), F.sum("clean").alias("clean"))
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    strong = (
        counts.where(precision >= 0.8)
        .withColumn("gain", F.col("toxic") * F.log(precision / toxic_rate))
        .where("gain >= 12")
        .collect()
    )
    support = {r.stem: r.toxic for r in strong}
    longer = {s[:n] for s in support for n in STEM_LENGTHS if n < len(s) and support.get(s[:n], 0) <= 1.1 * support[s]}
    stems: dict[str, float] = {}
    for row in sorted(strong, key=lambda r: (len(r.stem), r.stem)):
        if row.stem not in longer and not any(row.stem[:n] in stems for n in STEM_LENGTHS):
            stems[row.stem] = (row.toxic + toxic_rate) / (row.toxic + row.clean + 1)
    return stems


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit the grammar's weights on ``max_rows`` labelled rows at most.

    Rows with a null id or label are left out.  Without a toxic row the
    lexicon stays empty and only the built-in threats can match.
    """
    picked = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .dropna().groupBy("id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id").select(
        "text", "label").persist()
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    stems = _insult_stems(sample, toxic / rows) if toxic else {}
    model = ToxicityModel(stems, PRIOR)

    def readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {r for r, _ in model.clauses(text or "")} or {("", False)}
                out.update((*r, label) for r in found)
            yield pa.RecordBatch.from_pylist(
                [{"event": e, "target": t, "label": y, "n": n} for (e, t, y), n in out.items()],
                pa.schema([("event", pa.string()), ("target", pa.bool_()), ("label", pa.int32()), ("n", pa.int64())]))

    seen = Counter()
    for r in sample.mapInArrow(readings, "event string, target boolean, label int, n bigint").groupBy(
            "event", "target", "label").agg(F.sum("n").alias("n")).collect():
        seen[(r.event, r.target), r.label] += r.n
    sample.unpersist()

    def weight(reading: tuple, prior: float) -> float:
        yes, no = seen[reading, 1], seen[reading, 0]
        return (yes + PRIOR_ROWS * prior) / (yes + no + PRIOR_ROWS)

    return ToxicityModel(stems, {r: weight(r, p) for r, p in PRIOR.items()}, min(weight(("", False), 0.05), THRESHOLD / 2))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each row; empty and null texts get the unmatched score.

    A column that is already named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            scores = [model.score(texts[i].as_py()) if hit else model.unmatched
                      for i, hit in enumerate(model.candidates(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    schema = docs.select("*", F.lit(0.0).alias(score_col)).schema
    return docs.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id"):
    """Rows whose label is kept for testing: a quarter, by the checksum of the id's text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled rows that are not held out."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
