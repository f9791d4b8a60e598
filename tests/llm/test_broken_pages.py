"""Broken and unusual pages, made up for the tests."""

from __future__ import annotations

import time

import pytest

from loomkit.llm.page_text import parse_page


def texts(source):
    return [text for _, text in parse_page(source)[1]]


@pytest.mark.parametrize("part", [
    "<a b='c' ", "<div class=\"x", "<p a=\"1\" b='2' ", "<", "<!", "</", "<a '\"'\"", "</script ", "<script></script ", "\"'<b \"",
])
def test_a_megabyte_of_broken_tags_takes_under_a_second(part):
    start = time.process_time()
    parse_page("<article><p>Text</p>" + part * ((1 << 20) // len(part)))
    assert time.process_time() - start < 1


def test_tag_without_end_is_text_and_the_rest_is_read():
    source = "<article><p>One</p><p>a <b \"c\" 'd' \"e\" 'f' \"g\" 'h' \"i\" 'j' \"k\" 'l' \"m\" 'n' \"o\" <i>x</i></p><p>Two</p></article>"
    found = texts(source)
    assert found[0] == "One" and found[-1] == "Two" and len(found) == 3


def test_article_keeps_its_headline_and_sections():
    source = (
        "<header>Site</header><article><header><h1>Headline</h1></header><section class='related-work'><p>Work</p></section>"
        "<div class='post share'><p>Post</p></div><div class='share-buttons'>Share</div><div class='related-posts'>More</div>"
        "<div id='comments'>Me too</div><footer>By</footer></article>"
    )
    assert texts(source) == ["Headline", "Work", "Post"]


def test_linked_paragraph_stays_and_menu_goes_without_an_article():
    source = "<ul><li><a href='/'>Home</a></li></ul><h1><a href='/t'>Title</a></h1><p><a href='/x'>A linked sentence.</a></p><p>End</p>"
    assert texts(source) == ["Title", "A linked sentence.", "End"]
