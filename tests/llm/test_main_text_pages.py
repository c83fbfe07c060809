"""Page shapes that must not hide the article."""

from __future__ import annotations

import time

import pytest

from rxaudit.llm.main_text import main_text

# Text made up for the test.
STORY = "The old bridge over the river was closed on Monday, and the town will have to find the money for a new one by the end of the year."
MORE = "It is not the first time that the council has had to decide between a repair and a new building for the people of the town."


@pytest.mark.parametrize(
    "page",
    [
        "<form action='/x'><nav><a href='/'>Home</a></nav><div><p>{}</p><p>{}</p></div><input name='state'></form>",
        "<article data-title='The hidden cost of bridges'><p>{}</p><p>{}</p></article>",
        "<div><p>{}</p><p>{}</p></div><div><article><a href='/n'>Read next</a> New mayor</article></div>",
        "<div class='post category-privacy'><p>{}</p><p>{}</p></div>",
        "<div class='story share'><p>{}</p><p>{}</p></div>",
    ],
)
def test_the_article_is_found(page):
    assert main_text(f"<html><body>{page.format(STORY, MORE)}</body></html>") == f"{STORY}\n{MORE}"


def test_hidden_elements_and_comments_stay_out():
    page = f"<p>{STORY}</p><div hidden><p>{MORE}</p></div><div style='display: none'><p>{MORE}</p></div><div class='comments'><p>{MORE}</p></div>"
    assert main_text(page) == STORY
    assert main_text(f"<div class='comments'><p>{MORE}</p></div>") == ""


def test_time_grows_with_the_page():
    def seconds(tags: int) -> float:
        start = time.process_time()
        main_text("<div></b>" * tags + STORY)
        return time.process_time() - start

    seconds(1000)
    assert seconds(32_000) < 20 * max(seconds(4000), 0.01)
