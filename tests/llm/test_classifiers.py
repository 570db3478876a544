"""Held-out accuracy of the text classifiers, and their answers for odd texts."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language, quality, queries

from .conftest import ENGLISH, GERMAN, ODD_TEXTS


def test_language_of_held_out_documents(spark, sf, docs_of):
    out = queries.document_language(spark, sf).toPandas().merge(docs_of, on="doc_id")
    assert (out.held_out == out.doc_id.map(lambda d: zlib.crc32(str(d).encode()) % 4 == 2)).all()
    held_out = out[out.held_out & out.lang.notna()]
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert out.score.between(0, 1).all()


def test_language_of_odd_texts(spark, odd_docs):
    rows = [(k, " ".join(words[k % 7 :]), lang) for k in range(40) for words, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    names, scores = model.predict(ODD_TEXTS + [" ".join(GERMAN), "½ ² 3"])
    assert names[-2:] == ["de", "und"] and scores[-1] == 0
    assert [n == "und" for n in names[:-2]] == [not any(c.isalpha() for c in t or "") for t in ODD_TEXTS]
    found = language.with_language(odd_docs, model)
    assert found.columns == [*odd_docs.columns, "found"] and found.count() == odd_docs.count()
    unlearned = language.fit_language_model(odd_docs.limit(0), F.lit(True))
    assert {tuple(r["found"]) for r in language.with_language(odd_docs, unlearned).collect()} == {("und", 0.0)}


def test_filters_on_the_language_do_not_identify_texts_twice(spark, odd_docs):
    model = language.LanguageModel(["en"], np.ones((language.N_FEATURES, 1), dtype=np.float32))
    found = language.with_language(odd_docs, model).where("found.lang != 'und'").select("doc_id", "found.lang")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == sum(any(c.isalpha() for c in r["text"] or "") for r in odd_docs.collect())


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").toPandas()
    out = queries.document_quality(spark, root).toPandas().merge(labels, on="doc_id")
    held_out = out[out.held_out & out.quality.notna()]
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    good, bad = (held_out.score[held_out.quality == q].to_numpy() for q in (1, 0))
    assert np.mean(good[:, None] > bad) > 0.97
    assert out.score.between(0, 1).all() and (out.predicted == (out.score >= 0.5)).all()


def test_quality_of_odd_texts(spark, odd_docs):
    labels = odd_docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, None).otherwise(F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality.with_quality(odd_docs, quality.fit_quality_model(odd_docs, labels, F.lit(True))).select("text", "score").collect()
    assert len(scored) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert len({r["score"] for r in scored if not (r["text"] or "").strip()}) == 1
    unlearned = quality.fit_quality_model(odd_docs, labels.where("quality = 1"), F.lit(True))
    assert {r["score"] for r in quality.with_quality(odd_docs, unlearned).collect()} == {0.5}
