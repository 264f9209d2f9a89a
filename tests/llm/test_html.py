"""Text of pages with markup that browsers repair; the expected texts are written by hand."""

from __future__ import annotations

import time

import pytest

from cellspark.llm.html import parse

PAGES = {
    "<html><head><title>T</title><p>Hello": ["Hello"],
    "<head><meta charset=utf-8><title>T</title>Hello <b>you</b><p>there": ["Hello you", "there"],
    "<head><noscript><div>no script</div></noscript><style>p>a{}</style></head><body><p>Hello": ["Hello"],
    "<p title=it's>Hello</p><p>it's end</p>": ["Hello", "it's end"],
    "<p>one</p><video src=x><p>after": ["one", "after"],
    "<p>one</p><select><option>a<p>after": ["one", "a", "after"],
    "<p>one<select><option>a</select> two": ["one two"],
    '<p class="a"">Hello <b title="c">x': ["Hello x"],
    '<p title="a > b" id=\'c>d\'>Hello</p>': ["Hello"],
    '<p title="never closed>Hello</p><p>more': ["Hello", "more"],
    "<script>for(i=0;i<n;i++){a='</p>'}</script>text": ["text"],
    "1 < 2 &amp; 3 > 2<br>next": ["1 < 2 & 3 > 2 next"],
    "": [],
}


@pytest.mark.parametrize("page", PAGES)
def test_no_text_is_lost(page):
    assert [text for _, text, _ in parse(page).blocks] == PAGES[page]


def test_many_unclosed_elements_take_linear_time():
    start = time.process_time()
    parse("<video>x<select>y" * 50_000)
    parse("<p a=\"b\" c='d' " * 20 + "<p a='" * 20)
    assert time.process_time() - start < 30
