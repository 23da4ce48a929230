"""Main text of pages made up for the tests: several layouts, odd markup, and hosts of one and of many pages."""

from __future__ import annotations

import random

from modelwatch.llm.html_template import Page, extract_pages, main_text

SCHEMA = "page_id long, url string, html string, text string, slots string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def layout(kind: int, rng: random.Random, title: str, blocks: list[str]) -> str:
    """A page in one of three layouts; only the first names its article."""
    links = "".join(f"<li><a href=/{k}>{words(rng, 1)}</a>" for k in range(rng.randrange(2, 9)))
    text = "".join(f"<p>{b}</p>" for b in blocks)
    if kind == 0:
        return (f"<html><head><title>{title}</title><style>p{{}}</style></head><body><header>Site</header><nav><ul>{links}</ul></nav><main><article><header><h1>{title}</h1></header>{text}"
                f"<aside>{words(rng, 9)}</aside></article><section id=comments><article class=comment><p>{words(rng, 30)}</p></article></section></main><footer>&copy; us</footer>")
    if kind == 1:
        return (f"<body class='has-sidebar'><form action=/><div class='top-menu'>{words(rng, 3)}</div><div class=x7>{words(rng, 4)}</div><div id=c1><h1>{title}</h1><div class=t>{text}</div>"
                f"<div class='newsletter-signup'>{words(rng, 5)}</div></div><div class='left-sidebar'>{words(rng, 12)}</div><div class='cookie-notice'>We use cookies</div></form></body>")
    return f"<table><tr><td class=menu>{links}<td><h2>{title}</h2><div>{text}</div><p>Read more on our front page.</p></table><script>if (a < b) document.write('<p>no</p>')</script>"


def test_layouts_of_hosts_with_many_pages(spark):
    rng, rows, expected = random.Random(3), [], {}
    for k in range(90):
        title, blocks = words(rng, 4), [words(rng, rng.randrange(20, 60)) for _ in range(rng.randrange(3, 9))]
        rows.append((k, f"https://h{k % 3}.example.org/{k}", layout(k % 3, rng, title, blocks), "clash", "clash"))
        expected[k] = "\n\n".join([title, *blocks])
    got = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert {k: r.text for k, r in got.items()} == expected
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_copies_of_one_article_are_no_template(spark):
    rng = random.Random(4)
    body = [words(rng, 40), words(rng, 50)]
    rows = [(k, f"http://mirror.example.org/{k}", layout(0, rng, "One title", body), None, None) for k in range(40)]
    assert {r.text for r in extract_pages(spark.createDataFrame(rows, SCHEMA)).collect()} == {"\n\n".join(["One title", *body])}


def test_odd_pages(spark):
    page = "<article>a&nbsp;&amp;\n b<br>c<p>d <b>e</b>f<p>g &lt;p&gt;<script>x"
    rows = [(1, "http://a.org/", page, "", ""), (1, "http://a.org/", page, "", ""), (2, None, None, None, None), (3, "no address", "", None, None),
            (None, None, "<article>ü", None, None), (4, "http://a.org", "<nav>only</nav>", None, None), (5, "http://b.org", "<article>" + "<p>w" * 50_000, None, None)]
    got = sorted((r.page_id or 0, r.text) for r in extract_pages(spark.createDataFrame(rows, SCHEMA)).collect())
    text = "a & b c\n\nd ef\n\ng <p>"
    assert got == [(0, "ü"), (1, text), (1, text), (2, ""), (3, ""), (4, ""), (5, "\n\n".join("w" * 50_000))]
    assert extract_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_and_template_text_by_hand():
    html = "<body><div class=a>left out</div><div class=b><p>one</p><p>two</p></div>"
    assert Page(html).paths == ["", ">body", ">body>div.a", ">body>div.b", ">body>div.b>p", ">body>div.b>p"]
    assert main_text(html, {">body", ">body>div.b"}, set()) == "one\n\ntwo"
    assert main_text(html, set(), set()) == "left out\n\none\n\ntwo"
