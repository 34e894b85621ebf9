"""Licence notices found by rare words, against a search for every phrase at every place."""

import os
import re

from loanmart.llm import licences

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plainly(text):
    """(n_words, n_base, first_word, last_word, base_labels) the slow way."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
    places = [at for at, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def base(r):
    return r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels


def test_sample_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert {k: base(r) for k, r in found.items()} == {k: plainly(text) for k, text in texts.items()}
    gpl = {k for k, text in texts.items() if text and "GNU General Public License, version 3" in text}
    assert gpl and gpl == {k for k, r in found.items() if "gpl-3" in r.labels.split(",")}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found.values())
    assert all(r.score == 1.0 for r in found.values() if r.n_base)


def test_odd_documents(spark):
    texts = [
        None, "", "Under THE MIT\nLicense.", "under the mit license under the mit license", "mit license the under", "cc by", "by nc", "CC-BY-NC cc by nc",
        "cc by nc", "İ under the mit license İ", "apache license version 2.0 and apache license version 20", "the " * 300_000 + "cc by nc",
        "cc by nc " * 50_000, "nc nc by by cc cc by nc nc", "\x00cc\x7fby{nc}",
    ]
    rows = [*enumerate(texts), (2, texts[2])]
    docs = spark.createDataFrame([(doc, text, "clash") for doc, text in rows], "doc_id long, text string, labels string")
    found = sorted((r.doc_id, *map(str, base(r))) for r in licences.scan_licences(docs).collect())
    assert found == sorted((doc, *map(str, plainly(text))) for doc, text in rows)
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_longer_notices_need_their_key_phrase_and_score_by_what_is_in_place(spark):
    whole = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [whole, whole.replace("obtaining a copy", "who gets one"), whole.replace("free of charge", "for a fee"), "creative words in common"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in licences.scan_licences(docs).collect()}
    assert found[0] == ("mit", 1.0) and found[1][0] == "mit" and 0 < found[1][1] < 1
    assert found[2] == found[3] == ("", 0.0)
