"""Main text of pages that the test builds, and of whole tables against a plain cut of the article."""

from __future__ import annotations

import html
import re

from pyspark.sql import functions as F

from wattline.llm import html_text

PROSE = "The committee met on Tuesday to discuss the new bridge, and most of its members agreed that the old one had to go within a year."


def test_article_without_what_stands_around_it():
    page = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="home-page">
    <header><h2>Site</h2></header><div class='cookie-banner'><p>{PROSE} Accept?</p></div><nav><a href="/a>b">A</a></nav>
    <script>var x = "<p>no</p>";</script><article class="post"><h1>A &amp;amp; B</h1><p>One<b>two</b> &eacute;&nbsp;\n three<br>four</p>
    <p>Be.</p><aside>{PROSE}</aside><div class="ad">Buy</div><form>Name <input name=q></form><p>{PROSE}</article>
    <section id="comments"><p>{PROSE}</p></section><footer>&copy; 2020</footer></body>"""
    assert html_text.main_text(page) == f"A &amp; B Onetwo é three four Be. {PROSE}"


def test_pages_without_an_article():
    menu = "<ul>" + "<li><a href=x>Home</a></li>" * 5 + "</ul>"
    page = f"<body>{menu}<div><h1>Old bridge to go</h1><p>{PROSE}</p><p>{PROSE}</p></div>{menu}<div class=footer>{PROSE}</div>"
    assert html_text.main_text(page) == f"Old bridge to go {PROSE} {PROSE}"


def test_articles_in_wrappers_that_look_like_side_regions():
    article = f"<article><p>{PROSE}</p><div class=related><article>Other news</article></div></article>"
    for wrapper in ('body class="single has-sidebar"', 'div class="no-sidebar"', 'div class="sidebar-left"', "form id=page"):
        name = wrapper.split()[0]
        assert html_text.main_text(f"<{wrapper}><nav>Home</nav>{article}<div class=footer>{PROSE}</div></{name}>") == PROSE
    assert html_text.main_text(f"<div class=no-sidebar><p>{PROSE}</p><p>{PROSE}</p></div>") == f"{PROSE} {PROSE}"
    teaser = f"<section id=comments><article>{PROSE * 5}</article></section>"
    assert html_text.main_text(f"<div><p>{PROSE}</p><p>{PROSE}</p></div>{teaser}") == f"{PROSE} {PROSE}"


def test_a_menu_inside_an_article_is_dropped_by_its_links():
    menu = "<ul>" + "".join(f"<li><a href=x>{name}</a></li>" for name in ("Home", "World", "Our team", "Jobs")) + "</ul>"
    text = f"<h2>Old bridge</h2><p>{PROSE}</p>"
    for page in (f"{menu}{text}", f"{text}{menu}", f"<p>{PROSE}</p>{menu}{text}"):
        assert html_text.main_text(f"<article>{page}</article>") == html_text.main_text(f"<article>{page.replace(menu, '')}</article>")
    titles = "".join(f"<li><a href=x>A long history of bridges, part {i}</a></li>" for i in range(3))
    assert html_text.main_text(f"<article>{text}<ul>{titles}</ul></article>").count("history") == 3
    linked = "<h2><a href=x>Old bridge</a></h2>"
    page = f"<article>{linked}<p>{PROSE}</p><h3>Source</h3><p><a href=x>Gazette</a></p><h3>Notes</h3><table><tr><td>1<td>2</table></article>"
    assert html_text.main_text(page) == f"Old bridge {PROSE} Source Gazette Notes 1 2"


def test_only_whole_names_of_containers_mark_side_regions():
    kept = ['h2 id="social-policy"', 'h2 id="related-work"', "h3 id=search", 'section id="search-algorithms"', 'div class="share-price"']
    for element in kept:
        name = element.split()[0]
        assert html_text.main_text(f"<article><p>{PROSE}</p><{element}>More of it</{name}><p>{PROSE}</p></article>") == f"{PROSE} More of it {PROSE}"
    for names in ("share-buttons", "post ad-slot-300x250", "td-sidebar", "cookie_banner", "Related-Posts", "comments__list", "site-header"):
        assert html_text.main_text(f"<article><p>{PROSE}</p><div class='{names}'>{PROSE}</div></article>") == PROSE


def test_head_without_an_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><script>'<p>no</p>'</script><link rel=x>"
    assert html_text.main_text(f"{head}<body><article>{PROSE}</article>") == PROSE
    assert html_text.main_text(f"{head}<article>{PROSE}</article>") == PROSE


def test_odd_pages(make_docs):
    assert [html_text.main_text(x) for x in (None, "", "<br>", "<p>", "<!-- <article>x", "<script>x")] == [""] * 6
    assert html_text.main_text("<article>a < b <3</article") == "a < b <3"
    assert html_text.main_text("<article>" + f"<p>{PROSE}</p>" * 5000).count("bridge") == 5000
    assert html_text.main_text("<article>" + "<div>" * 20_000 + PROSE) == PROSE
    assert make_docs([]).select(html_text.extract(F.col("text"))).collect() == []


def test_table_matches_a_plain_cut(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    for r in pages.select("html", html_text.extract(F.col("html")).alias("found")).collect():
        article = re.search(r"<article>(.*)</article>", r["html"], re.DOTALL)[1]
        article = re.sub(r"</?(?:p|h1|br)>", " ", article).replace("<b>", "")
        assert r["found"] == " ".join(html.unescape(article).split())
