"""Documents rearranged around their middles, against a plain version that cuts unit by unit."""

import hashlib
import os
import re

from loanmart.llm import middles


def plainly(doc_id, text, seed=42):
    """(n, form, prefix_chars, middle_chars, output) the slow way."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 80
    return len(units), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def assert_rearranged(docs, rows):
    done = middles.fill_in_middles(docs)
    found = done.withColumn("text", middles.restored(done.output, done.form)).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.text, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output) for r in found) == sorted(
        (doc is None, doc, text or "", n, form, p or 0, m or 0, out) for doc, text in rows for n, form, p, m, out in [plainly(doc, text)]
    )
    return {r.form for r in found}


def test_sample_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    assert assert_rearranged(docs, [(r.doc_id, r.text) for r in docs.collect()]) == {"plain", "spm", "psm"}


def test_odd_documents(spark):
    texts = [
        None, "", " ", "\n\t \x0b\x0c\r", "one", " one", "one ", "a b  c", "\U0001f600 \U0001f600́ x", "half <", "P> a <M", "<P>", "a <S> b",
        "<<P", ">>", "\x00 \x1c\x1f\x85", "w " * 400_000, "x" * 1_000_000, " " * 300_000,
    ]
    rows = [(100 * k + i, text) for k in range(8) for i, text in enumerate(texts)] + [(5, "twice the same"), (5, "twice the same")]
    docs = spark.createDataFrame([(doc, text, "clash", 1) for doc, text in rows], "doc_id long, text string, output string, h1 int")
    assert_rearranged(docs, rows)
    assert middles.fill_in_middles(docs.limit(0)).count() == 0
    assert middles.fill_in_middles(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).count() == 1
