import time

from postflow.llm.html_text import main_text, with_main_text

LONG = "Many plain words stand in this paragraph of the article, without any markup between them. " * 3

PAGE = f"""<html><head><title>T</title><style>p{{}}</style><script>var a = "</p><p>no";</script></head><body>
<div class="site-header"><a href="/">Home</a></div><nav><ul><li><a>One</a></li><li><a>Two</a></li></ul></nav>
<div id="cookie_notice">We use cookies.</div><article class="post"><h1>The &eacute;nd &amp; more</h1>
<p>{LONG}</p><p>Short<br>one.</p><div class="ad">Buy now</div><ul><li>First <b>it</b>em</li><li>Second</li></ul>
<form><input value="x">Send</form><section class="comments"><p>{LONG} said a reader</p></section></article>
<aside>More</aside><footer>&copy; somebody</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE) == "\n\n".join(
        ["The énd & more", " ".join(LONG.split()), "Short one.", "First item", "Second"])


def test_page_without_article_element():
    page = f"<body><div><a>Home</a> <a>News</a></div><div><h2>Head</h2><div>{LONG}</div><div>{LONG}</div><p>End.</p></div>"
    text = " ".join(LONG.split())
    assert main_text(page) == "\n\n".join(["Head", text, text, "End."])


def test_sections_of_unequal_length_without_article_element():
    long, short = "Plain words of a long paragraph. " * 10, "A short paragraph closes the text, in a few plain words."
    page = (f"<body><div><a>Home</a> <a>News</a></div><div><section><h2>One</h2><p>{long}</p><p>{long}</p></section>"
            f"<section><h2>Two</h2><p>{short}</p><p>{short}</p></section></div></body>")
    assert main_text(page) == "\n\n".join(["One", long.strip(), long.strip(), "Two", short, short])


def test_marked_wrappers_and_headings_stay():
    text = " ".join(LONG.split())
    inner = f'<h2 id="related-work">Related work</h2><p>{LONG}</p>'
    side = '<div class="sidebar"><p>Other posts</p></div>'
    for body in (f"<article>{inner}</article>", f"<div>{inner}</div>"):
        for name in ("content with-sidebar", "layout no-sidebar"):
            assert main_text(f'<body><div class="{name}">{body}{side}</div></body>') == f"Related work\n\n{text}"


def test_comments_marked_up_as_articles_go():
    text = " ".join(LONG.split())
    said = f"<p>{LONG} {LONG} said a reader</p>"  # made up for the test
    article = f"<article><p>{LONG}</p></article>"
    for comments in (f'<div class="comments"><article>{said}</article></div>', f'<article class="comment">{said}</article>'):
        assert main_text(f"<body>{article}{comments}</body>") == text
        assert main_text(f'<main><div class="with-sidebar">{article}</div>{comments}</main>') == text


def test_form_around_the_page_stays():
    text = " ".join(LONG.split())
    for body in (f"<article><p>{LONG}</p></article>", f"<div><p>{LONG}</p></div>"):
        assert main_text(f"<body><form><nav>Menu</nav>{body}<form>Send</form></form></body>") == text


def test_density_leaves_out_stray_lines_without_article_element():
    text = " ".join(LONG.split())
    page = (f"<body><div><p>Welcome, sign in</p></div><div><h1>Head</h1><div><p>{LONG}</p><p>{LONG}</p></div></div>"
            "<div><h3>Latest posts</h3><ul><li><a>One</a></li></ul></div><div><p>All rights reserved</p></div></body>")
    assert main_text(page) == f"Head\n\n{text}\n\n{text}"


def test_only_the_last_word_of_a_name_marks_running_text():
    page = f"<article><p>{LONG}</p><p class='share-price'>Up <b id='ad-rate'>two</b></p><p class='cookie-notice'>No</p></article>"
    assert main_text(page) == " ".join(LONG.split()) + "\n\nUp two"


def test_time_grows_with_the_number_of_open_tags():
    def seconds(n: int) -> float:
        pages = ["<i>x</b>" * n, "<div>x</i>" * n, "<article>x</p>" * n, "<b><div>" + "<i>x</b>" * n, "<section>x" * n]
        start = time.process_time()
        for page in pages:
            assert "x" in main_text(page)
        return time.process_time() - start

    seconds(1_000)
    assert seconds(80_000) < 24 * seconds(10_000)


def test_odd_pages(spark):
    pages = [None, "", "<html></html>", "plain text", "<p>un<b>closed <p>two", "<script>only", "<p>" + "a" * 300_000,
             "</div></p>x", "<nav>menu</nav>"]
    df = spark.createDataFrame([(p, 1) for p in pages], "html string, text int")
    out = [r.text for r in with_main_text(df).collect()]
    assert out == ["", "", "", "plain text", "unclosed\n\ntwo", "", "a" * 300_000, "x", ""]
    assert with_main_text(df.limit(0)).count() == 0
