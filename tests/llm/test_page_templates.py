"""Templates go from made-up pages, and article text with names like a template's stays."""

from issuelake.llm.extraction import extract_main_text

PAGES = "page_id long, url string, html string"


def test_names_within_articles_and_long_menus(spark):
    article = (
        '<article><h1>Title {0}</h1><h2 id="related-work">Related {0}</h2><section class="social-policy"><p>Policy {0}</p></section>'
        '<h2 id="search">Search {0}</h2><p id="notice-of-1832">Notice {0}</p></article>'
    )
    rows = [(0, "https://one.example/0", article.format(0))]
    # The same names on several pages of a host are its own furniture, whatever they hold; whole words always are.
    furniture = '<article><p>Body {0}</p><div class="related-posts">See {0}</div><div class="comments">Reply {0}</div></article>'
    rows += [(i, f"https://two.example/{i}", furniture.format(i)) for i in range(1, 4)]
    # Short texts without an article element, under a menu that is longer than they are.
    menu = "<div>" + "".join(f"<div>Menu entry number {i}</div>" for i in range(30)) + "</div>"
    rows += [(i, f"https://three.example/{i}", f"<body>{menu}<div>Short {i}</div></body>") for i in range(10, 16)]
    # Copies of one article under different menus don't make it a template.
    rows += [(i, f"https://four.example/{i}", f"<div>Menu {i}</div><article><p>Same</p></article>") for i in range(20, 27)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == (
        {0: "Title 0\n\nRelated 0\n\nPolicy 0\n\nSearch 0\n\nNotice 0"} | {i: f"Body {i}" for i in range(1, 4)}
        | {i: f"Short {i}" for i in range(10, 16)} | {i: "Same" for i in range(20, 27)}
    )
