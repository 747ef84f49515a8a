"""Vector operators against brute force, and page text on made-up pages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import page_text, top_k, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, block int"


def made_up_vectors(n: int = 300) -> list[tuple]:
    """Clusters around a few centres, exact copies, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(n):
        x = centres[i % 12] + rng.normal(size=16) * (0.08 if i % 3 else 0.6)
        rows.append((i, (x / np.linalg.norm(x)).astype(np.float32).tolist(), i % 2, 0))
    rows += [(n + i, rows[5][1], 1, 0) for i in range(8)]
    rows += [(900, None, 1, 0), (901, [float("nan")] * 16, 1, 0), (902, [None] * 16, 1, 0), (903, [0.0] * 16, 1, 0), (904, rows[5][1], None, 0)]
    return rows


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 64)
    rows = made_up_vectors()
    got = top_k.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=4).collect()
    usable = {r[0]: np.floor(256 * np.array(r[1], float)) for r in rows if r[0] not in (900, 901, 902)}
    for query in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:4]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert mine == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    few = top_k.top_k(spark.createDataFrame(rows[:3], SCHEMA), F.col("vec_id") == 0)
    assert few.count() == 2
    assert top_k.top_k(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 32)
    rows = made_up_vectors()
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    usable = {r[0]: (np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)), r[2]) for r in rows if r[0] < 900}
    links = {i: {j for j, (v, m) in usable.items() if j != i and m == l and u @ v >= 0.98} for i, (u, l) in usable.items()}
    assert all(got[i].n_links <= len(links[i]) for i in usable)
    assert sum(got[i].n_links for i in usable) >= 0.9 * sum(map(len, links.values())) > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 905))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert {got[i].component_id for i in range(300, 308)} == {got[5].component_id}


def test_vector_links_inside_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 64))
    vectors[::3] = vectors[0] + rng.normal(size=(500, 64)) * 0.12
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1, 0) for i, v in enumerate(vectors.astype(np.float32))]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).agg(F.sum("n_links")).first()[0]
    exact = np.array([r[1] for r in rows])
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    links = int((exact @ exact.T >= vector_dedup.COSINE).sum()) - len(rows)
    assert links > 100_000 and 0.995 * links <= got <= links


def test_page_text_leaves_templates_out(spark):
    passage = "A passage that many articles share."
    pages = [
        (i, f"https://site.example/{i}", f"<html><head><title>t</title></head><body><div class=top><b>Site</b> slogan</div>"
         f"<article><h1>Title {i}</h1><p>Body&amp;soul   of {i}.<br>next<p>{passage}<div class='x'>Read our app page</div></article>"
         "<div id='comments'><p>first!</p></div><script>var a = '</p><p>no';</script></body></html>")
        for i in range(20)
    ] + [
        (20, None, None), (21, "x", ""), (22, "https://one.example/", "<p>No article &lt;here&gt; <i>at</i> all</p><nav>menu</nav>"),
        (23, "https://one.example/", "broken <p>markup <b"),
    ]
    rows = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(pages)
    for i in range(20):
        assert got[i].text == f"Title {i} Body&soul of {i}. next {passage}"
    assert [got[i].text for i in (20, 21, 22)] == ["", "", "No article <here> at all"]
    assert got[23].text.startswith("broken markup")
    assert all(r.n_chars == len(r.text) for r in rows)


def test_names_alone_do_not_remove_the_article():
    body = "<h1>Title</h1><p>The text of the page, longer than what is around it.</p>"
    prose = "<p>The text of the page, longer than what is around it.</p>"
    comments = "<div id=comments><article class=comment><p>first!</p></article></div>"
    text = "The text of the page, longer than what is around it."
    for page, wanted in [
        (f'<article class="post has-sidebar">{body}</article>{comments}', f"Title {text}"),
        (f'<article class="post has-sidebar">{prose}</article>{comments}', text),
        (f'<div class="content no-comments"><article>{prose}<div class="ad">Buy</div></article></div>', text),
        (f'<div class="widget"><article class="post">{prose}</article></div>{comments}', text),
        (f'<main><div class="content no-comments">{prose}</div>{comments}</main>', text),
        (f'<main><h1>Title</h1><article class="post with-comments">{prose}</article>{comments}</main>', f"Title {text}"),
        (f'<body><div class="page has-sidebar">{prose}</div>{comments}</body>', text),
        (f'<nav class="menu"><article>{prose}</article></nav><article role="complementary">{prose}</article>', text),
        (f'<article>{prose}</article><article class="related-post"><p>Another</p></article>', text),
    ]:
        assert page_text.Page(page).text() == wanted, page


@pytest.mark.parametrize("inside, text", [
    ('<p>One.</p><a class="share">Share this</a><span class="advert">Buy now</span><p>Two.</p>', "One. Two."),
    ('<p>One <span class="ad">Buy <span>now</span> here</span><span>more</span> word.</p>', "One more word."),
    ('<p>One <a class="share">Share<p>Two <b>bold</b>.</p>', "One Two bold."),
    ('<p>O<em class="lead">n</em>e <a class="share-price" href="#">price</a>.</p></span>', "One price."),
])
def test_inline_adverts_and_share_links_are_left_out(inside, text):
    assert page_text.Page(f"<body><article><h1>Title</h1>{inside}</article></body>").text() == f"Title {text}"
