"""Main text of pages made up for these tests."""

from __future__ import annotations

from panelcast.llm.page_text import extracted_pages, main_text

ARTICLE = "The river rose in the night and the bridge was closed until noon. " * 3


def page(body, menu="<nav><a href=/>Home</a></nav>"):
    return (f"<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body>{menu}"
            f"<div class='content'>{body}</div><div class=sidebar>{ARTICLE * 9}</div>"
            f"<div class=\"comments\"><p>{ARTICLE}</p></div><footer>Imprint</footer></body></html>")


def test_text_without_surroundings():
    html = page("<h1>High &amp; dry</h1><script>var a = '<p>no</p>';</script><p>One\n  two<br>three &#233;<b>x</b>"
                "<!-- <p>no</p> --></p><form><p>Your name</p></form><p></p><ul><li>a<li>b</ul>")
    assert main_text(html, None) == "High & dry\nOne two three \u00e9x\na\nb"


def test_odd_pages():
    assert main_text(None, None) == main_text("", None) == main_text("<p></p>", "x") == ""
    assert main_text("just text &lt;b&gt;", None) == "just text <b>"
    assert main_text("<div><p>open <b>tags", None) == "open tags"
    assert main_text("a < b", None) == "a < b"
    assert len(main_text("<p>" + "word " * 400_000, None)) == 5 * 400_000 - 1
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000, None) == "deep"


def test_all_parts_of_an_article_without_article_element():
    body = (f"<h1>Flood</h1><div class=intro>In short.</div><div class=body><p>{ARTICLE}</p><div>More.</div></div>"
            "<table><tr><td>Level</td><td>7 m</td></tr></table>")
    assert main_text(page(body), None) == f"Flood\nIn short.\n{ARTICLE.strip()}\nMore.\nLevel\n7 m"


def test_wrappers_named_after_their_parts():
    inner = f"<nav>Home</nav><div class=text><h1>Flood</h1><p>{ARTICLE}</p></div><div class=sidebar>{ARTICLE * 9}</div>"
    wanted = f"Flood\n{ARTICLE.strip()}"
    for start, end in (("<div class='has-sidebar'>", "</div>"), ("<div class='page no-comments'>", "</div>"),
                       ("<div class=sidebar-right>", "</div>"), ("<form action=/page.aspx>", "</form>"),
                       ("<form><div id=menu-page>", "</div></form>")):
        for text in (inner, inner.replace("div class=text", "article"), inner.replace("h1", "h2")):
            assert main_text(f"<body><p><a href=#text>Skip</a></p>{start}{text}{end}<footer>Imprint</footer>", None) == wanted, start


def test_parts_of_an_article_named_like_lists_of_links():
    body = (f"<article><header class=entry-header><h1>Flood</h1></header><p>{ARTICLE}</p><h2 id=the-menu>The menu</h2>"
            "<table class=share-prices><tr><td>Oil</td><td>7</td></tr></table><section id=related-work><p>Others "
            "<a href=/x>saw</a> it.</p></section>{}</article>")
    wanted = f"Flood\n{ARTICLE.strip()}\nThe menu\nOil\n7\nOthers saw it."
    asides = ("<div class=share-links><p>Share</p><a href=/s>Send this to a friend</a></div>",
              "<div class=related><h3>More</h3><ul><li><a href=/1>The bridge</a><li><a href=/2>The river</a></ul></div>",
              "<div class=comments><p>I saw it too.</p></div>", "<nav class=menu>Next page</nav>",
              "<div class='ad widget'>Buy a boat.</div>")
    for aside in ("", *asides, "".join(asides)):
        assert main_text(page(body.format(aside)), None) == wanted, aside


def test_adverts_within_a_line():
    advert = "<span class=ad>Buy <span>a <b>boat</b></span> now</span>"
    assert main_text(f"<article><p>The river {advert}rose.</p><p>It <i>fell</i>.</p></article>", None) == "The river rose.\nIt fell."
    assert main_text("<article><p>One <span class=ad>Buy</p><p>Two</p></article>", None) == "One\nTwo"
    assert main_text("<article><p>One <span class=ad>Buy", None) == "One"


def test_host_votes_overrule_a_page_with_little_text(spark):
    # The notice has no telling name, so only the other pages of the host show that it isn't the article.
    notice = "<div class='box'><p>" + "We changed our terms of use. " * 5 + "</p></div>"
    rows = [(i, f"http://a.org/{i}", page(f"<p>{ARTICLE} {i}</p>")) for i in range(5)]
    rows += [(5, "http://A.org/5", page("<p>Short.</p>", notice)), (6, None, page("<p>Alone.</p>")), (7, "http://b.org/", None),
             (7, "http://b.org/", None)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, host string")
    found = extracted_pages(pages)
    texts = {row["page_id"]: row["text"] for row in found.collect()}
    assert found.count() == len(rows)
    assert texts[5] == "Short." and texts[6] == "Alone." and texts[7] == ""
    assert texts[0] == f"{ARTICLE}0"
    assert extracted_pages(pages.where("false")).count() == 0
