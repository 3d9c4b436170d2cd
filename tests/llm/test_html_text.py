import pytest

from tidepool.llm.html_text import extract_text, main_text

# Made-up pages for the test.
PARAGRAPHS = ["The first paragraph is long enough to read, &amp; it has a <a href='/x'>link</a>.", "The second one has a break<br>and   some\nmore   text in it for good measure."]
READ = "The first paragraph is long enough to read, & it has a link.\n\nThe second one has a break and some more text in it for good measure."
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
FURNITURE = (
    "<header><h1>Site name</h1></header><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'><p>We use cookies to make this page work better for you.</p></div>"
    "<aside><p>A sidebar with quite a lot of text that is not part of it.</p></aside><form><label>Your name</label><input></form><script>var a = '<p>no</p>';</script>"
)
AFTER = "<section id='comments'><article class='comment'><p>What a great text, I read all of it twice.</p></article></section><footer><p>Imprint</p></footer>"


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<div><div class='content'>{}</div></div>", "<main>{}</main>", "<form><main>{}</main></form>"])
def test_article_without_page_furniture(wrap):
    assert main_text(f"<html><head><title>t</title></head><body>{FURNITURE}{wrap.format(BODY)}{AFTER}</body></html>") == READ


@pytest.mark.parametrize("tag", ["div", "section"])
def test_article_in_several_blocks(tag):
    parts = [[f"{'Text of the article. ' * n}{i}" for i in range(5)] for n in (10, 7, 5)]
    blocks = "".join(f"<h2>Part {k}</h2><{tag}>{''.join(f'<p>{p}</p>' for p in part)}</{tag}>" for k, part in enumerate(parts))
    links = "<div>" + "<p><a href='/'>Another text of this site</a></p>" * 5 + "</div>"
    read = "\n\n".join(x for k, part in enumerate(parts) for x in [f"Part {k}", *part])
    assert main_text(f"<body>{FURNITURE}<div>{blocks}</div>{links}{AFTER}</body>") == read


def test_title_lists_and_unclosed_tags():
    page = "<body><nav>menu</nav><article><h1>Title</h1><p><b>Bold start.<br><p>Next one.<ul><li>a<li>b</ul><table><tr><td>1<td>2</table></article>"
    assert main_text(page) == "Title\n\nBold start.\n\nNext one.\n\na\n\nb\n\n1\n\n2"


def test_pages_without_markup_or_text():
    assert [main_text(x) for x in (None, "", "  ", "<p></p>", "plain &lt;text&gt;", "<nav>only a menu</nav>")] == ["", "", "", "", "plain <text>", ""]


def test_long_pages_and_deep_nesting():
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert len(main_text("<p>" + "word " * 200_000)) == 999_999


def test_repeated_rows_clashing_names_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, BODY, "old"), (1, BODY, "old"), (None, None, None)], "page_id int, html string, text string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "text"]
    assert sorted((str(r[0]), r[1]) for r in got.collect()) == [("1", READ), ("1", READ), ("None", "")]
    assert extract_text(pages.limit(0)).count() == 0
