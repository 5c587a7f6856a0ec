"""Page text, nearest neighbours and near-duplicate vectors, against plain versions on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from ordermart.llm import embedding_dedup, hamming_search, page_text
from ordermart.llm.components import connected_components
from ordermart.llm.vectors import usable_vectors


def test_main_text_of_an_article():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li>Menu</ul></nav>"
            "<div class='ad'>Buy</div><article><h1>Head &amp; line</h1><p><b>One\n two<br>three<p>caf&eacute;&nbsp;x"
            "<div class=comments>nice!</div></article><!-- <p>no --><footer>&copy; me</footer>")
    assert page_text.main_text(page, None, set()) == "Head & line\nOne two three\ncafé x"


def test_templates_are_deduced_by_host(spark):
    """Pages without an article: the host's fixed notice goes, what varies in the main slot stays."""
    rows = [(i, f"http://h.example.com/{i}", f"<body><div>Legal line of the host</div><section><p>Story {i} runs on "
             f"and on</p><p>Shared passage</p></section></body>", "x") for i in range(6)]
    rows += [(10, None, None, "x"), (11, "no url", "", "x"), (12, "http://one.example.org", "<p>Alone", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {row.page_id: row.text for row in page_text.extract_main_text(pages).collect()}
    assert all(found[i] == f"Story {i} runs on and on\nShared passage" for i in range(6))
    assert (found[10], found[11], found[12]) == ("", "", "Alone")
    assert page_text.extract_main_text(pages.limit(0)).isEmpty()


def test_templates_decide_within_and_beside_articles(spark):
    """Made-up pages: lines that every article repeats go, body text outside the article stays, copies keep theirs."""
    rows = [(i, f"http://h.example.com/{i}", f"<article><h1>Title {i}</h1><div class=zz>Pass it on</div><p class=yy>Call us"
             f"</p><p>Opening {i}</p></article><div class=rest><p>The story {i} goes on</p></div>") for i in range(5)]
    rows += [(i, "http://copies.example.com/", "<article><p>Always the same</p></article>") for i in range(10, 15)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in page_text.extract_main_text(pages).collect()}
    assert found == {i: f"Title {i}\nOpening {i}\nThe story {i} goes on" for i in range(5)} | {
        i: "Always the same" for i in range(10, 15)}


STORY = "<p>The story {0} goes on and on</p>"
WANTED = "The story {0} goes on and on"


@pytest.mark.parametrize("page, wanted", [
    ("<div class='site-content with-sidebar'><article>" + STORY + "</article><div class=sidebar>Post {0}</div></div>", WANTED),
    ("<div class='post comments-open'>" + STORY + "</div><div class=comments><p>Nice {0}!</p></div>", WANTED),
    ("<div class=widget><main>" + STORY + "</main></div>", WANTED),
    ("<article><header class=entry-header><h1>Title {0}</h1></header>" + STORY + "</article>", "Title {0}\n" + WANTED),
    ("<article><div class=a><h2>Summary</h2></div>" + STORY + "<div class=b><h3>More</h3></div></article>", "Summary\n" + WANTED),
    ("<article><p title='a > b'>Body {0}</p><a href=x>y</a></article>", "Body {0}\ny"),
    ("<article><div id='post-{0}'><div class=zz>Pass it on</div>" + STORY + "</div></article>", WANTED)])
def test_hints_never_cost_the_article(spark, page, wanted):
    """Made-up pages of one host whose class names, headings, quotes and numbered ids could mislead."""
    rows = [(i, f"http://h.example.com/{i}", page.format(i), "x") for i in range(5)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, _template string")
    found = page_text.extract_main_text(pages).collect()
    assert len(found) == 6 and {(row.page_id, row.text) for row in found} == {(i, wanted.format(i)) for i in range(5)}
    assert found[0]._template == "x"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: random ones, a crowd, pairs and a chain of near copies, and unusable ones."""
    rng = np.random.default_rng(6)
    base = rng.normal(size=(900, 16))
    crowd = rng.normal(size=16) + 0.05 * rng.normal(size=(600, 16))
    pairs = base[:50] * 3 + 0.02 * rng.normal(size=(50, 16))
    turn = np.linspace(0, 2, 12)[:, None]
    chain = np.cos(turn) * np.eye(16)[0] + np.sin(turn) * np.eye(16)[1]
    x = np.vstack([base, crowd, pairs, chain])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [float("nan")] * 16), (5004, [1.0]),
           (None, [1.0] * 16), rows[3]]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_neighbours_are_found(spark, vectors):
    x, table = vectors
    rows = usable_vectors(table, "vec_id", "embedding").cache()
    assert rows.count() == len(x)
    found: dict = {}
    for row in hamming_search.nearest(rows, rows.filter("id % 20 = 0"), 5, per_block=400).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    hits = 0
    for query, own in found.items():
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:5].tolist()) & {near for near, _ in own.values()})
        assert all(score == pytest.approx(distance[near]) for near, score in own.values())
    assert len(found) == -(-len(x) // 20) and hits >= 0.9 * 5 * len(found)
    assert hamming_search.nearest(rows.limit(0), rows.limit(0)).isEmpty()
    assert hamming_search.nearest(rows.filter("id < 3"), rows.filter("id = 0")).count() == 2


def test_every_code_within_the_radius_is_probed():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(500, 24))
    coder = hamming_search.fit_coder(x, 5)
    index = hamming_search.MultiIndex(coder, 5, np.arange(500), x)
    for radius in (0, 3, 7, 11, 24):
        apart = np.bitwise_count(index.codes ^ index.codes[7]).sum(1)
        assert index.within(index.codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_links_of_near_duplicates(spark, vectors):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = usable_vectors(table, "vec_id", "embedding").cache()
    found = {row.id: row for row in embedding_dedup.near_duplicate_vectors(rows).collect()}
    assert {i: row.n_links for i, row in found.items()} == {i: n for i, n in enumerate(linked.sum(1).tolist()) if n}
    assert all(found[int(b)].component == found[int(a)].component for a, b in zip(*np.nonzero(linked)))


def test_isolated_pairs_count_beside_a_large_group(spark, monkeypatch):
    """Made-up vectors: a third are copies of one another, the others pairs that the search is kept from finding."""
    rng = np.random.default_rng(9)
    base = rng.normal(size=(300, 32))
    x = np.vstack([np.tile(rng.normal(size=32), (300, 1)), base, base + 0.2 * rng.normal(size=(300, 32))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    for name in ("first_neighbours", "improved"):
        monkeypatch.setattr(embedding_dedup, name, lambda *_, search=getattr(embedding_dedup, name): search(*_).filter(
            "a < 300 and b < 300"))
    monkeypatch.setattr(embedding_dedup, "PORTION", 32 * 400)
    want = {i: (299, 0) for i in range(300)} | {i: (1, 300 + i % 300) for i in range(300, 900)}
    for audited in (1000, 50):  # more than have links; few, so that the audit fails and all are compared
        monkeypatch.setattr(embedding_dedup, "AUDITED", audited)
        found = embedding_dedup.near_duplicate_vectors(rows, turns=1).collect()
        assert {row.id: (row.n_links, row.component) for row in found} == want


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame(chain + star + [(1, 1), (None, 3), (9, 8), (8, 9)], "a long, b long")
    want = {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(200, 260))} | {8: 8, 9: 8}
    assert {row.node: row.component for row in connected_components(links).collect()} == want
