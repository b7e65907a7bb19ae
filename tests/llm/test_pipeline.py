"""The corpus stages on documents made up for the test, each judged on what it was given."""

from corpus_pipeline import STAGES
from tests.llm.conftest import prose


def test_each_stage_takes_effect(spark, tmp_path):
    item = prose(30, 500)
    texts = {1: prose(80), 2: prose(80), 3: "I will kill you. " + prose(60, 200), 4: f"{prose(40, 300)} {item}", 5: None, 6: "",
             **{k: f"menu of the site\n{prose(60, 1000 + 70 * k)}" for k in range(10, 15)}}
    docs = spark.createDataFrame([(k, t, "en", "s" if k >= 10 else f"t{k}", len(t or "")) for k, t in texts.items()],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        assert docs.columns == before.columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert kept[0].keys() == texts.keys() - {3}
    assert kept[1].keys() == kept[0].keys() and all("menu" not in (kept[1][k] or "") for k in range(10, 15))
    assert kept[2].keys() == kept[1].keys() - {2, 6}
    assert kept[3].keys() == kept[2].keys() - {4}
    packed = STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == kept[3].keys()
