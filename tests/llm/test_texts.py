"""Classifiers on held-out rows, page extraction and chat formats."""

import os
import random

import pytest

from loanmart.llm import chats, language, pages, templates, toxicity


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language.document_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "de"), (4, "12 %", None), (5, "", "en"), (6, "x" * 3_000_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert found[6].lang_pred in ("en", "de")
    assert language.fit_languages(docs.where("lang IS NULL")) is None
    assert language.identify_languages(docs, None).where("lang_pred = 'und'").count() == len(rows)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    german = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'de'").select("doc_id").collect()}
    held = [(r.score, labels[r.doc_id], r.doc_id in german) for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    toxic, clean = [s for s, t, _ in held if t], [s for s, t, _ in held if not t]
    area = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert area > 0.95
    # Most toxic documents are English; the others have few examples to learn from.
    few = [s for s, t, rare in held if t and rare]
    assert sum(s >= toxicity.TOXIC for s in toxic) >= 0.75 * len(toxic) and sum(s >= toxicity.TOXIC for s in few) >= 0.5 * len(few)
    assert sum(s >= toxicity.TOXIC for s in clean) < 0.01 * len(clean)


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "")], "doc_id long, text string")
    for marks in ([], [(1, None)], [(1, 0), (2, 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
        assert all(r.toxicity <= 0.5 for r in toxicity.score_toxicity(docs, model).collect())


PAGE = """<!DOCTYPE html><html><head><title>x</title><script>if (a < b) document.write("<p>no</p>")</script></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookieNotice"><p>We use cookies, as you know, on this site.</p></div>
<div class="content"><h1>Title &amp; more</h1><p>A first paragraph, with commas, and   <b>bold</b> words.<br>Next line.
<p>A second one, never closed, &lt;really&gt;.<ul><li>one</li><li>two</ul></div>
<div class="comments"><p>I, for one, disagree, with all, of this, and more, and so on, at length.</p></div>
<form><p>Your name, please</p></form><footer>&copy; Site</footer></body></html>"""


def test_main_text():
    assert pages.main_text(PAGE).split("\n\n") == [
        "Title & more", "A first paragraph, with commas, and bold words. Next line.", "A second one, never closed, <really>.", "one", "two",
    ]
    assert [pages.main_text(x) for x in (None, "", "<", "<nav>a</nav>", "plain")] == ["", "", "<", "", "plain"]


def test_article_of_headings_only_keeps_its_text():
    page = "<nav>Home</nav><article><h1>Title</h1><div><h2>Part</h2></div></article><h3>Elsewhere</h3>"
    assert pages.main_text(page) == "Title\n\nPart"
    assert pages.main_text(page.replace("article", "div")) == ""


def test_article_keeps_its_links_and_loses_what_is_named():
    story = "<p>The court ruled on Monday, after two years, that the dam may stay.</p>"
    sources = '<ul><li><a href="/a">Ruling of the court</a></li><li><a href="/b">Report on the dam</a></li></ul>'
    parts = [
        ('<p><a href="/r">The full ruling</a> is public.</p>', "The full ruling is public."),
        (sources, "Ruling of the court\n\nReport on the dam"),
        ('<div class="notice-period"><p>Owners have a month to object.</p></div>', "Owners have a month to object."),
        ('<section id="search-results"><p>Divers found nothing.</p></section>', "Divers found nothing."),
        ("<!--><p>One.</p><!---><p>Two.</p><!-- <p>Three.</p> -->", "One.\n\nTwo."),
        (f'<div class="related-posts">{sources}</div>', None), ('<div class="siteNotice"><p>We moved.</p></div>', None),
        ('<div class="ad"><p>Buy now.</p></div>', None), ('<div id="comments"><p>I, for one, disagree.</p></div>', None),
    ]
    page = f"<nav>{sources}</nav><article>{story}{''.join(html for html, _ in parts)}</article><div>{sources}</div>"
    wanted = ["The court ruled on Monday, after two years, that the dam may stay.", *(text for _, text in parts if text)]
    assert pages.main_text(page) == "\n\n".join(wanted)


def test_pages_keep_other_columns(spark):
    rows = spark.createDataFrame([(1, None, "u"), (2, PAGE, None)], "page_id long, html string, url string")
    found = {r.page_id: r for r in pages.extract_text(rows).collect()}
    assert found[1].text == "" and found[2].text.startswith("Title")


def test_template_language():
    source = "{% for x in xs %}{% if x.n == 1 + 1 %}two{% elif not x.n %}none{% else %}{% generation %}{{ x.n | twice }}{% endgeneration %}{% endif %};{% endfor %}"
    filters = {"twice": lambda value: value * 2}
    assert templates.compile_template(source, filters)(xs=[{"n": 2}, {"n": 0}, {"n": 7}]) == ("two;none;14;", [(9, 11)])
    assert templates.fold(templates.parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% endif %}d"), {}) == ("all", ("value", "abcd"))
    for wrong in ("{% if x %}", "{{ x.__class__() }}", "{{ }}", "{% import os %}", "{{ x | missing }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(wrong, filters)
    with pytest.raises(templates.TemplateError):
        templates.compile_template("{{ x.__class__ }}")(x="text")


def test_conversations_read_back(spark):
    # Made up: chat turns from control strings and backslashes, with null and repeated rows.
    rng = random.Random(3)
    parts = ["<|end|>", "<|text|>", "</s>", "[INST]", "\\", "<", "|", "[", "\n", "ok", "<|turn|>", "<\\|end|>"]
    turns = {conv: [(rng.choice(["user", "assistant", "<|text|>"]), "".join(rng.choices(parts, k=rng.randint(0, 6)))) for _ in range(5)] for conv in range(200)}
    rows = [(conv, k, role, text, "x") for conv, said in turns.items() for k, (role, text) in enumerate(said)]
    rows += [(900, None, None, None, "x"), (901, 0, "assistant", "twice", "x"), (901, 0, "assistant", "twice", "x")]
    formatted = chats.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    found = {r.conv_id: r for r in formatted.collect()}
    for conv, said in turns.items():
        assert chats.read_turns(found[conv].formatted) == said
        spans = zip(found[conv].loss_starts, found[conv].loss_ends)
        assert [chats.restore(found[conv].formatted[a:b]) for a, b in spans] == [text for role, text in said if role == "assistant" and text]
    assert chats.read_turns(found[900].formatted) == [("", "")]
    digest = {r.conv_id: r for r in chats.summarize_formatted(formatted).collect()}
    assert (digest[901].n_turns, digest[901].loss_chars) == (2, 10)
