"""Parsing and labelling of pages; all pages are made up for the tests."""

import time

import pytest

from vidpulse.llm import main_text

STORY = "The ferry left late that morning, and nobody on the quay seemed to mind. " * 6
MENU = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News</a><li><a href='/c'>Sport</a><li><a href='/d'>Shop</a></ul>"
NOTE = "Copyright 2026."


@pytest.fixture(scope="module")
def network():
    return main_text.train_labeller()


def extracted(spark, network, *pages):
    rows = spark.createDataFrame([(page,) for page in pages], "html string")
    return [row.text for row in main_text.extract_main_text(rows, network).collect()]


def test_parts_without_telling_names(spark, network):
    page = f"<body><div class='x1'>{MENU}</div><div class='x2'><p>{STORY}</p><p>{STORY}</p></div><div class='x3'>{NOTE}</div>"
    table = f"<table><tr><td>{MENU}</td></tr><tr><td><p>{STORY}</p><p>{STORY}</p></td></tr></table>"
    story = f"{STORY.strip()}\n{STORY.strip()}"
    assert extracted(spark, network, page, table) == [story, story]


@pytest.mark.parametrize("section", ["<![foo[bar]]>", "<![CDATA[x]]>", "<![if IE]>", "<![endif]>", "<!foo>", "<![>"])
def test_sections_without_meaning_are_left_out(section):
    assert [block.text for block in main_text.page_blocks(f"<p>a {section}b</p>")] == ["a b"]
    main_text.page_blocks(f"<p>a {section[:-1]}")


def test_items_end_without_their_end_tags():
    blocks = main_text.page_blocks("<ul class=menu><li class=one>a<li>b<ul><li>c</ul>d</ul><table><tr><td class=two>e<td>f<tr><td>g</table>h")
    assert [block.text for block in blocks] == list("abcdefgh")
    paths = {block.text: block.path for block in blocks}
    assert paths["b"] != paths["a"] and paths["f"] == paths["g"] and paths["h"] == 0


@pytest.mark.parametrize("piece", ["<b>x", "<b>x</b> y", "<li>x", "<div>x", "x<br>", "<p><i>x"])
def test_time_grows_with_the_length_only(piece):
    def seconds(times):
        started = time.process_time()
        main_text.page_blocks("<p>" + piece * times)
        return time.process_time() - started

    seconds(1000)
    assert seconds(40_000) < 40 * max(0.05, seconds(4_000))


def test_empty_table(spark, network):
    assert main_text.extract_main_text(spark.createDataFrame([], "html string, text string"), network).columns == ["html", "text", "text_"]
