"""The stages of the corpus pipeline on small tables."""

import os

from odd_rows import DOCS, odd_documents, prose
from pyspark.sql import functions as F

import corpus_pipeline
from plyframe.llm import bpe_transducer
from plyframe.sources.tables import materialize


def test_repeated_rows_and_null_ids_keep_one_copy(spark):
    # Made-up texts: a long and a short one in rows that stand twice, and three without an id.
    long, short, copied = prose(1, 80), prose(2, 12), prose(3, 90)
    texts = [(5, long), (5, long), (6, short), (6, short), (None, prose(4, 70)), (None, prose(5, 70)), (None, copied), (9, copied), (8, copied)]
    docs = spark.createDataFrame([(i, text, "en", "web", "x", None, None) for i, text in texts], DOCS).repartition(3)
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = materialize(stage(spark, docs, ""), name)
    assert docs.columns == DOCS.names and set(columns) > set(DOCS.names)
    kept = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert kept == sorted([(5, long), (6, short), (0, prose(4, 70)), (0, prose(5, 70)), (8, copied)])


def test_texts_stay_when_no_document_has_a_language(spark):
    rows = [(i, text, None, "web", "x", None, None) for i, text in enumerate(["some words", "12 34", None, "漢字"])]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(0, "und"), (3, "und")}


def test_all_stages_keep_columns_with_names_of_their_own(spark):
    extra = ["score", "lang_pred", "n_words", "n_removed", "weight", "reads", "row_key", "component_id", "spans"]
    docs = odd_documents(spark).withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in extra})
    given = {r.doc_id: r for r in docs.collect()}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = materialize(stage(spark, docs, ""), name)
        for row in docs.collect():
            assert all(row[c] == f"{c} {row.doc_id}" for c in extra)
    assert docs.columns == columns and docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    encoded = corpus_pipeline.encode_texts(spark, docs, "")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert {r.doc_id: r.text for r in bpe_transducer.decode(encoded, file).collect()} == texts
    assert set(texts) < set(given)


def test_run_goes_through_all_stages(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert {"doc_id", "ids"} <= set(corpus_pipeline.run(spark, str(tmp_path)).columns)
