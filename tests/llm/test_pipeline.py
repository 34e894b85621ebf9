"""Stages of the training-data pipeline on small made-up documents."""

import numpy as np

import corpus_pipeline
from loanmart.llm.packing import DOCUMENT_END
from loanmart.llm.wordpieces import encoder, word_tokenizer


def test_packed_windows_hold_the_token_ids(spark):
    texts = {1: "A short text, with signs!", 2: "word " * 3000, 3: None}
    docs = spark.createDataFrame([(doc, text, "x") for doc, text in texts.items()], "doc_id long, text string, source string")
    found = {doc: [] for doc in texts}
    for piece in sorted(corpus_pipeline.pack_windows(spark, docs, "").collect(), key=lambda p: p.start):
        ids = np.frombuffer(piece.ids, f"<u{piece.token_bytes}").tolist()
        assert len(ids) == piece.length
        found[piece.doc_id] += ids
    tool = encoder(word_tokenizer()).tokenizer
    for doc, text in texts.items():
        assert found[doc] == [*tool.encode(text or "", add_special_tokens=False).ids, DOCUMENT_END]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text = " ".join(f"w{k}" for k in range(100))
    other = " ".join(f"v{k}" for k in range(100))
    rows = [
        (1, text, "first"),
        (1, text, "delivered twice"),
        (2, text + " more", "near copy"),
        (2, other, "unique text under the id of a near copy"),
        (3, None, "no words"),
        (3, None, "no words"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").coalesce(1)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r.row for r in found.collect()) == sorted(rows[k][2] for k in (0, 3, 4, 5))


def test_filters_keep_the_columns_of_documents(spark, tmp_path):
    """Made-up documents whose own columns are named like the classifiers' results."""
    english, german = "the cat and the dog are in the house", "der Hund und die Katze sind in dem Haus"
    rows = [(k, f"{english if k % 2 else german} {k}", "en" if k % 2 else "de", "own", 7.0) for k in range(40)]
    rows += [(90, english, None, "own", 7.0), (91, None, "en", "own", 7.0), (92, "", None, "own", 7.0), (93, "12 %", None, "own", 7.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, toxicity double")
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns
    found = {r.doc_id: r for r in known.collect()}
    assert set(found) == {*range(40), 90} and found[90].lang == "en" and {r.lang_pred for r in found.values()} == {"own"}

    marks = [(k, int(k % 2 == 0)) for k in range(40)]
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    found = {r.doc_id: r for r in clean.collect()}
    assert {k for k in found if k < 90} == set(range(1, 40, 2)) and {91, 92} <= set(found) and {r.toxicity for r in found.values()} == {7.0}
