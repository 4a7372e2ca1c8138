"""The pipeline's stages in sequence, on repeated rows, null ids and further columns. All texts are made up."""

import random

import corpus_pipeline
from admitflow.operators.materialize import materialize


def test_one_row_of_each_text_stays(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(n)) for n in (80, 90, 100, 110, 10, 12, 120)]
    ids = [1, 2, None, None, 3, None, 2]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)]
    rows += [*rows[1:], (None, texts[0], "en", "s", len(texts[0])), (7, texts[1], None, "s", len(texts[1]))]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, row string, kept string").repartition(3)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near duplicates", "repeated passages"):
        docs = materialize(stages[name](spark, docs, ""))
        assert sorted((r["text"], r["doc_id"]) for r in docs.collect()) == sorted(zip(texts, ids))
        assert {(r["row"], r["kept"]) for r in docs.collect()} == {("x", "y")}
    mixed = stages["source mix"](spark, docs, "")
    assert sorted((r["text"], r["doc_id"]) for r in mixed.collect()) == sorted(zip(texts, ids))
    assert stages["token ids"](spark, mixed, "").where("n_tokens > 0").count() == len(texts)
