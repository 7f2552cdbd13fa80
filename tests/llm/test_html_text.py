"""Main texts of made-up pages in many layouts."""

import time

import pytest

from encore.llm.html_text import main_text

PARAGRAPHS = [f"Paragraph {i} of the story, with enough words in it to count as text." for i in range(4)]
WANT = "\n".join(PARAGRAPHS)
STORY = "".join(f"<p>{line}</p>" for line in PARAGRAPHS)
OPEN_STORY = "".join(f"<p>{line}" for line in PARAGRAPHS)
MENU = "<nav><ul><li><a href=/>Home</a><li><a href=/about>About</a></ul></nav>"
FOOT = "<footer><p>All rights reserved by the people who wrote this page, and by nobody else.</footer>"


@pytest.mark.parametrize(
    "body",
    [
        f'<main class="main has-sidebar">{STORY}</main>',
        f'<div class="no-sidebar">{STORY}</div>',
        f'<div class="content-sidebar-wrap">{STORY}</div>',
        f'<article class="post comment-status-open">{STORY}</article>',
        f'<article class="post search-result">{STORY}</article>',
        f'<div id="sidebar"><article>{STORY}</article></div>',
        f"<p class=ad>Buy<p>{PARAGRAPHS[0]}{''.join(f'<p>{line}' for line in PARAGRAPHS[1:])}",
        f"<article>{OPEN_STORY}</article>",
        f"<article>{STORY.replace('<p>', '''<p title=it's>''')}</article>",
        f"<article><a href=/story>{STORY}</a></article>",
        f"<table><tr><td class=sidebar>More of our stories, all of them worth reading<td>{STORY}</table>",
        f"<ul><li class=promo>Our best offers, only today and only for you<li>{STORY}</ul>",
        f"<article>{STORY}<div class='site-footer'><div>Written by</div>someone</div></article>",
        f"<article>{STORY}<span class=share-buttons>Share <span>this</span> now</span></article>",
        f"<article>{STORY}</article><section id=comments><article><p>{'A reader has much to say here. ' * 40}</article></section>",
        f"<article>{STORY}</article><ol class=comment-list><li class=comment><article class=comment-body>{'Indeed! ' * 90}</article></ol>",
        f"<div class=cookie-banner>{'We use cookies to make this page better for you. ' * 9}</div><div>{STORY}</div>",
        f"<!-- <article> > --><script>document.write('<p>no')</script><div\nclass='text'>{STORY}</div >",
    ],
)
def test_layouts(body):
    for head in ("<head><title>T</title></head><body>", "<head><meta charset=utf-8><title>T</title>"):
        assert main_text(f"<!DOCTYPE html><html>{head}{MENU}{body}{FOOT}") == WANT


def test_only_the_linked_paragraph_of_an_article():
    assert main_text(f"{MENU}<article><p><a href=/x>{PARAGRAPHS[0]}</a></p></article>{FOOT}") == PARAGRAPHS[0]


def test_short_lines_inside_an_article_stay():
    lines = [*PARAGRAPHS, "a", "b", "c", "d", "e", *PARAGRAPHS, "f"]
    assert main_text(f"<article>{''.join(f'<p>{line}</p>' for line in lines)}</article>") == "\n".join(lines)


@pytest.mark.parametrize(
    "part", ["<a ", "<div>", "</b>", "<li><div>", "<p x='", '<p x="', "<b></i>", "<!--", "<script>", "< ", "<td><table>", "<div></p>", "<a b=>"]
)
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    assert isinstance(main_text(part * (1_000_000 // len(part))), str)
    assert time.process_time() - start < 15
