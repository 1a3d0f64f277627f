import random
import re
from functools import reduce

import numpy as np
from pyspark.sql import functions as F

from aurum.llm.html_text import extract_text
from aurum.llm.nearest import highest_products
from aurum.llm.personal_data import find_personal_data, passes_luhn, pattern_spans
from aurum.llm.quality import drop_poor, fit, held_out, quality_scores
from aurum.llm.span_model import made_up_examples, trained_model
from aurum.llm.wrappers import article_text, dump, expression, load, merge, page_wrapper

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else None,
            "card": 14 <= len(digits) <= 19 and passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    for _ in range(5000):  # made-up strings of the characters that matter
        text = "".join(rng.choices("a1@.+- (2_%0\n,é", weights=[3, 6, 2, 4, 2, 2, 2, 1, 6, 1, 1, 4, 1, 1, 1], k=rng.randint(3, 60)))
        expected = [(m.start(), i, m.end(), kind) for i, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text) if valid(kind, m[0])]
        assert [tuple(s) for s in pattern_spans(text)] == [(a, b, kind) for a, _, b, kind in sorted(expected)]
    assert pattern_spans("a" * 200_000 + "1" * 200_000) == []


def test_span_model_on_held_out_examples():
    right = [trained_model().decode(text) == spans for text, spans in made_up_examples(300, seed=99)]
    assert sum(right) >= 290


def test_personal_data_in_odd_rows(spark, docs):
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(got) == docs.count() and not got[0].spans
    text = 'Made up: token = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda", mail a.b@c.example'
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start : s.end] for s in row.spans] == [text[18:58], "a.b@c.example"]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).round(2).tolist() for i in range(3000)} | {i: [0.5] * 8 for i in range(3000, 5000)}
    odd = [(5000, None), (5100, [None] * 8), (5200, [float("nan")] * 8), (5300, []), (None, [1.0] * 8)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = {}
    for r in highest_products(frame, F.col("id") % 500 == 0, k=5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    ids = np.array(list(vectors))
    whole = np.floor(np.array(list(vectors.values()), np.float32).astype(float) * 1024).astype(int)
    assert set(got) == set(range(0, 5000, 500))
    for query, found in got.items():
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        assert [found[k] for k in range(1, 6)] == [(i, scores[i]) for i in best]
    assert highest_products(frame.limit(0), F.col("id") == 0).count() == 0


def test_quality_is_learnt_from_labels(spark, docs):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["the", "ra", "mo", "in", "su"], k=rng.randint(1, 3)))
    rows = [(i, " ".join(word() + ("###" if i % 3 == 0 else "") for _ in range(40)), int(i % 3 > 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts, labels = frame.drop("quality"), frame.drop("text")
    model = fit(texts, labels)
    tested = quality_scores(texts, model).join(labels, "doc_id").where(held_out()).collect()
    assert len(tested) > 80 and all((r.score >= 0.3) == (r.quality == 1) for r in tested)
    assert all(0 <= r.score <= 1 for r in quality_scores(docs, model).collect())
    kept = drop_poor(texts.withColumn("score", F.lit("x")), labels)
    assert kept.columns == ["doc_id", "text", "score"] and kept.count() == 400
    assert quality_scores(docs, fit(docs.limit(0), labels.limit(0))).count() == docs.count()


def page(body):
    return ('<html><head><title>t</title><script>var a = "</p>";</script></head><body><header><a href="/">Home</a></header><div id="cookie-notice">Cookies</div>'
            f'<div class="main-menu"><a>x</a></div>{body}<aside>side</aside><form>mail</form><div class="readerComments"><p>first!</p></div><footer>foot</footer>')


def test_article_text(spark):
    pages = [(i, f"https://a.example/{i}", page(f"<article><h1>T&amp;{i}</h1><p>Some <b>bo</b>ld\n text<br><p>more<span class=ad>buy</span></article>")) for i in range(3)]
    pages += [(10 + i, f"https://b.example/{i}", page(f"<div><h1>Title {i}</h1><p>Body {i}</div><div>All rights reserved</div>")) for i in range(4)]
    pages += [(20, None, None), (21, "", ""), (22, "x", "<" * 5000), (23, "x", "<div>" * 5000 + "deep"), (24, "y", "text only")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(frame).collect()}
    assert got[1] == ("T&1 Some bold text more", 23) and len(got) == len(pages)
    assert got[11][0].startswith("Title 1 Body 1") and got[20] == got[21] == ("", 0) and got[24] == ("text only", 9)
    assert extract_text(frame.limit(0)).count() == 0


def host_texts(pages):
    wrapper = load(dump(reduce(merge, map(page_wrapper, pages))))
    return [article_text(html, wrapper) for html in pages]


def test_only_text_seen_on_several_pages_is_template():
    plain = [page(f"<div><p>Body {i}</p></div><div><h4>All rights reserved</h4></div>") for i in range(4)]
    once = page("<div><p>Body</p><blockquote>Said once</blockquote><pre>x = 1</pre><pre>x = 1</pre><pre>x = 1</pre></div><div><h4>All rights reserved</h4></div>")
    assert host_texts([*plain, once]) == [*(f"Body {i}" for i in range(4)), "Body Said once x = 1 x = 1 x = 1"]
    marked = [page(f"<article><p>Text {i}</p></article>") for i in range(4)]
    assert host_texts([*marked, page("<section><h2>Title</h2><p>No article element</p></section>")])[-1] == "Title No article element"
    copies = [f'<div class="menu">{i}</div><p><a>to {i}</a></p><div><h1>One</h1>article</div>' for i in range(5)]
    assert host_texts(copies) == ["One article"] * 5


def test_only_whole_names_set_elements_apart():
    inside = ('<section id="social-history"><h2 id="related">Related</h2><p>Past</p></section><section id="sharing" class="has-sidebar">Work</section>'
              '<div class="widget-area">w</div><div class="post share-buttons">s</div><section id="comments">c</section>')
    for start in ('<body class="has-sidebar"><article class="post comments-open">', '<body class="sidebar"><main id="menu">', '<body><article id="comments">'):
        assert host_texts([f"<html class=social>{start}{inside}"]) == ["Related Past Work"]
    comments = '<article class="comment even" id="comment-7">first</article><article id="div-comment-8" class="comment-body">second</article>'
    assert host_texts([f"<main><article>Text</article>{comments}</main>"]) == ["Text"]


def test_text_after_deep_nests_stays_in_its_article():
    nest = "<div>" * 150 + "deep<section><div>unclosed</section>" + "</div>" * 150
    assert host_texts([f"<div><article>before{nest}after</article></div><p>outside</p>"]) == ["before deep unclosed after"]


def test_articles_survive_unusual_markup():
    article = "<article><h1>Title {0}</h1><p>Text {0}</p></article>"
    for before, after in (("<svg viewBox='0 0 1 1'/>", ""), ("<select-menu></select-menu><style-guide>", ""), ("<form action=x><input>", "</form><form>Log in</form>"),
                          ("<main><div><h2>Teaser {0}</h2></div>", "</main>"), ("", "<div>" * 120 + "<nav>Menu {0}</nav></div>")):
        pages = [page((before + article + after).format(i)) for i in range(4)]
        assert host_texts(pages) == [f"Title {i} Text {i}" for i in range(4)], before


def test_the_template_decides_inside_articles_too():
    pages = [page(f"<article><p>Text {i}</p><section><b>Read this article in our app</b></section></article>") for i in range(4)]
    assert host_texts(pages) == [f"Text {i}" for i in range(4)]
    deep = "<article>" + "<div>" * 150 + "<p>Far down {0}</p><nav>Menu {0}</nav><p>End {0}</p></article>"
    assert host_texts([page(deep.format(i)) for i in range(4)]) == [f"Far down {i} End {i}" for i in range(4)]


def test_wrappers_have_optional_and_repeated_parts():
    pages = ["<ul><li>a<li>b</ul><p>x</p>", "<ul><li>c</ul>", "<h1>t</h1><ul><li>d<li>e</ul>"]
    assert expression(reduce(merge, map(page_wrapper, pages))) == "ul(li(#text)+) p()? h1(#text)?".replace("h1(#text)", "h1()")
