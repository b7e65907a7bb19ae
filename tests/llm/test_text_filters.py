"""Toxicity, boilerplate lines, quality statistics and benchmark leaks."""

import collections
import math
import random
import re

import numpy as np
import pytest

from tabularis.llm.decontamination import find_leaks
from tabularis.llm.line_dedup import SITE_LINE_DEDUP_SQL, drop_boilerplate_lines, site_line_dedup
from tabularis.llm.quality import CORE, STEPS, judge_quality, robust_estimates
from tabularis.llm.toxicity import GRAMMAR, document_toxicity, fit_toxicity, score_toxicity
from tests.conftest import duck, folder, normalised
from tests.llm.conftest import prose


@pytest.mark.parametrize("symbols, reading", [
    ("toi", ("i", True)), ("ntoi", ("I", True)), ("noooi", ("i", False)), ("rti", ("1", True)), ("qiq", ("1", False)),
    ("qoqi", ("i", False)), ("th", ("h", True)), ("oo", ("", False)),
])
def test_grammar_readings(symbols, reading):
    assert GRAMMAR.last_state(symbols)[1] == reading


def test_toxicity_of_held_out_documents(spark):
    scores = {r.doc_id: r for r in document_toxicity(spark, folder("sf0.1")).collect()}
    labels = spark.read.parquet(folder("sf0.1") + "/labels.parquet").collect()
    held = [(scores[r.doc_id].predicted, r.toxic) for r in labels if scores[r.doc_id].held_out]
    hits = sum(p and t for p, t in held)
    assert hits >= 0.85 * sum(t for _, t in held)
    assert hits >= 0.8 * sum(p for p, _ in held)
    assert all(0 <= r.score <= 1 for r in scores.values())


def test_toxicity_without_training_rows(spark, empty_docs):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = fit_toxicity(empty_docs, labels)
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "I will kill you.")], "doc_id bigint, text string")
    scores = [r.score for r in score_toxicity(docs, model).orderBy("score").collect()]
    assert scores[0] == scores[1] == scores[2] < 0.3 <= scores[3]


def test_boilerplate_lines_match_sql(spark):
    for name in ("sf0.01", "odd"):
        con = duck(folder(name))
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder(name)}/documents.parquet')")
        want = normalised(con.execute(SITE_LINE_DEDUP_SQL).fetchall())
        assert normalised([tuple(r) for r in site_line_dedup(spark, folder(name)).collect()]) == want


def test_boilerplate_lines_odd_rows(spark, empty_docs):
    assert drop_boilerplate_lines(empty_docs).collect() == []
    rows = [(k, f"menu\nstory {k}\n\n menu ", None) for k in range(5)] + [(9, None, None), (None, "", None), (7, "menu", "b")]
    docs = spark.createDataFrame(rows, "site int, text string, source string")
    texts = collections.Counter(r.text for r in drop_boilerplate_lines(docs).collect())
    assert texts == collections.Counter([*(f"story {k}\n" for k in range(5)), None, "", "menu"])


def test_quality_statistics_match_brute_force(spark, empty_docs):
    assert judge_quality(empty_docs).collect() == []
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["a", "bb", "$c", "é#", "\n", "\t"], k=rng.randrange(90))) for _ in range(60)]
    texts += ["", None, "x " * 5000, " \n \n", "one two\none two\none two"]
    docs = spark.createDataFrame([(k, t, "en", None) for k, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string")
    for r in judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert not (r.kept and r.base_failed)


def test_robust_estimates_match_plain_concentration_steps(spark):
    """A fifth of the rows lies far off and must not move the estimate."""
    rng = np.random.default_rng(3)
    x = np.r_[rng.normal(size=(160, 2)) @ [[2, 1], [0, 0.5]], rng.normal(20, 1, (40, 2))]
    rows = spark.createDataFrame([("g", *map(float, r)) for r in x], "group string, a double, b double")
    got = robust_estimates(rows, {"a": 0.1, "b": 0.1}).first()

    def quantile(values, share):
        return np.sort(values)[math.ceil(share * len(values)) - 1]

    mean = np.array([quantile(x[:, i], 0.5) for i in range(2)])
    cov = np.diag([(1.4826 * quantile(abs(x[:, i] - mean[i]), 0.5)) ** 2 + 0.01 for i in range(2)])
    for _ in range(STEPS):
        distance = np.einsum("ni,ij,nj->n", x - mean, np.linalg.inv(cov), x - mean)
        near = x[distance <= quantile(distance, CORE)]
        mean, cov = near.mean(0), np.cov(near.T, bias=True) + 0.01 * np.eye(2)
    factor = np.array([[got.l_0_0, 0], [got.l_1_0, got.l_1_1]])
    assert [got.m_a, got.m_b] == pytest.approx(mean, abs=1e-9)
    assert abs(mean).max() < 0.6
    assert factor @ factor.T == pytest.approx(cov, abs=1e-9)


def test_quality_rejects_outliers_of_a_group(spark):
    rows = [(k, prose(80 + k, k), "en", "s") for k in range(120)]
    rows += [(k, " ".join(f"{w}###" for w in prose(80, k).split()), "en", "s") for k in (500, 501)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {500, 501}


def test_quality_judges_small_groups_by_their_language_or_all_texts(spark):
    rows = [(k, prose(80 + k, k), "en", f"s{k % 30}") for k in range(120)] + [(200, prose(90, 7), "fr", "t")]
    rows += [(k, " ".join(f"{w}###" for w in prose(80, k).split()), lang, "s1") for k, lang in ((500, "en"), (501, "fr"))]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {500, 501}


def test_leaks_with_edits(spark, empty_docs):
    items = [(1, prose(30)), (2, prose(25, 50)), (3, "short"), (4, None), (5, "twenty byte question")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    edited = items[0][1].upper().replace("RIVER", "RVER").replace(" ", "\n", 3)
    docs = spark.createDataFrame([(1, "intro " + items[0][1]), (2, f"x {edited} y"), (3, prose(300, 20)), (4, None), (5, ""),
                                  (6, items[1][1]), (6, items[1][1]), (7, items[0][1][:90]), (8, "a short text"), (9, " Short\n"),
                                  (10, "so: Twenty byte question?"), (11, "twenty byte questoin")], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.item_id, r.start) for r in find_leaks(docs, benchmark).collect())
    assert [f for f in found if f[0] != 3] == [(1, 1, 6), (2, 1, 2), (6, 2, 0), (6, 2, 0), (9, 3, 1), (10, 5, 4)]
    assert find_leaks(empty_docs, benchmark).collect() == []


def test_leaks_count_edits_in_characters(spark):
    item = "Où naît la rivière 🚣 près de Besançon, là-haut ?"
    benchmark = spark.createDataFrame([(1, f" {item}\n", 0), (None, item, 0), (3, " \t ", 0)], "item_id bigint, text string, key int")
    texts = [f"é🚣 {item}", f"é🚣 {item.replace('🚣', 'é')}", f"é {item.replace('è', 'e')}", "\t" * 20 + item]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id bigint, text string, key int")
    found = sorted((r.doc_id, r.item_id, r.start, r.end, r.edits) for r in find_leaks(docs, benchmark).collect())
    size = len(item)
    assert found == [(k, i, at, at + size, e) for k, at, e in ((0, 3, 0), (1, 3, 1), (2, 2, 2), (3, 20, 0)) for i in (-1, 1)]
    assert find_leaks(docs, benchmark.where("item_id = 3")).collect() == []


def test_leaks_cut_short_at_the_edges_of_a_document(spark):
    item = prose(30)
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    early, late = item[:100] + item[101:], item[:-20] + item[-19:]
    texts = [early, f"{early} and more text", item[3:], f"{prose(40, 60)} {late}", f"{prose(40, 60)} {item[:-3]}"]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark).collect()
    at = len(prose(40, 60)) + 1
    assert sorted((r.doc_id, r.start, r.end, r.edits) for r in found) == [
        (0, 0, len(early), 1), (1, 0, len(early), 1), (2, 0, len(item) - 3, 3),
        (3, at, len(texts[3]), 1), (4, at, len(texts[4]), 3)]


def test_leaks_match_brute_force(spark):
    """Every item with few edits is found; the least edits come from a plain alignment over the whole text."""
    rng = random.Random(4)
    items = [prose(20 + k, 7 * k) for k in range(12)]
    texts = []
    for k in range(40):
        item = list(items[k % 12])
        for _ in range(k % 9):
            at = rng.randrange(len(item))
            item[at:at + 1] = rng.choice([[], ["x"], [item[at], "y"]])
        texts.append(f"{rng.random()} {''.join(item)} {rng.random()}")
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                       spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    edits = {(r.doc_id, r.item_id): r.edits for r in found}

    def least(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            before, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
        return min(row)

    for k, text in enumerate(texts):
        item = items[k % 12]
        assert edits.get((k, k % 12)) == (n if (n := least(item.lower(), text.lower())) <= min(len(item) // 20, (len(item) - 16) // 16) else None)


def test_threats_count_in_any_form(spark, empty_docs):
    model = fit_toxicity(empty_docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert model.score("He was killing you.") >= 0.3 > model.score("He was not killing you.")  # made up for the test


def test_added_columns_replace_those_of_the_same_name(spark, empty_docs):
    docs = spark.createDataFrame([(k, f"menu\n{prose(60, k)}", "en", "s", 1, 2, "mine") for k in range(4)],
                                 "doc_id bigint, text string, lang string, source string, score int, removed int, `group` string")
    model = fit_toxicity(empty_docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {r.score for r in score_toxicity(docs, model).collect()} == {model.unmatched}
    assert {r.removed for r in drop_boilerplate_lines(docs, removed_col="removed").collect()} == {1}
    assert {(r.group, r.removed) for r in judge_quality(docs).collect()} == {("mine", 2)}
