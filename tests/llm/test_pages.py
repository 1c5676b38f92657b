"""Web archives and main texts, over small pages made up for the tests."""

import hashlib
import time
from itertools import product

import numpy as np
import pytest

from recspark.llm.main_text import extract_main_text, main_text, minimum_cut
from recspark.llm.web_archive import archive_pages, merge_runs, url_key

STORY = "A long enough paragraph of the story that the page is about, with nothing else in it."
PAGE = f"""<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site name</header>
<nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav><div class="ad">Buy now</div>
<article><h1>Title</h1><p>{STORY}<p>Fish &amp; <b>chips</b>\n  today.<br></article>
<div class="comments"><p>{STORY} I disagree.</p></div><aside>Popular</aside><form>Mail <input></form><footer>&copy; us</footer>"""


def test_main_text_leaves_the_rest_of_the_page():
    assert main_text(PAGE) == f"Title {STORY} Fish & chips today."


@pytest.mark.parametrize("page", ["", "<", "<p", "<!-- open", "<script>x", "</p></p>", "<div class='ad'>x"])
def test_broken_pages_have_no_text_or_a_little(page):
    assert main_text(page) in ("", "<", "<p")


def test_pages_without_marked_article():
    assert main_text(f"<body><div><p>{STORY}</p><p>Short.</p><p>{STORY}</p></div><footer>Us</footer>") == f"{STORY} Short. {STORY}"


@pytest.mark.parametrize("wrapper", ['div class="container no-sidebar"', 'div class="has-sidebar"', 'div class="legal"', 'div class="responsive"', 'form id="page"'])
def test_wrappers_leave_the_article(wrapper):
    page = f'<body><{wrapper}><nav>Home</nav><article><div class="entry-header"><h1>Title</h1></div><p>{STORY}</p></article></{wrapper.split()[0]}>'
    assert main_text(page) == f"Title {STORY}"


def test_tables_and_layouts_without_article():
    table = f'<div class="table-responsive"><table><tr><td>{STORY}</table></div>'
    assert main_text(f"<article><p>{STORY}</p>{table}</article>") == f"{STORY} {STORY}"
    assert main_text(f'<div class="layout no-sidebar"><p>{STORY}</p></div>') == STORY


@pytest.mark.parametrize("part", ['div class="comments"', 'div class="comments-area"', "aside", 'div class="related"'])
def test_other_articles_stay_out(part):
    page = f"<main><article><p>{STORY}</p></article></main><{part}><article><p>{STORY} Another.</p></article></{part.split()[0]}>"
    assert main_text(page) == STORY


@pytest.mark.parametrize("name", ["site-footer", "cookie-banner", "main-nav", "ad-slot", "share-buttons", "footer-links"])
def test_compound_names_beside_the_text(name):
    assert main_text(f'<div><p>{STORY}</p></div><div class="x {name}"><p>{STORY} Beside.</p></div>') == STORY


def test_cut_parts_at_the_cheapest_edges():
    assert minimum_cut([3.0, -1.0, -4.0], [(0, 1, 2.0), (1, 2, 0.5)]) == [True, True, False]
    assert minimum_cut([], []) == []


def test_cuts_are_the_cheapest_of_all():
    made = np.random.default_rng(8)
    for _ in range(150):
        n = int(made.integers(1, 9))
        supplies = made.normal(0, 2, n).round(2).tolist()
        edges = [(k, k + 1, float(made.uniform(0, 2).__round__(2))) for k in range(n - 1)]
        edges += [(int(a), int(b), 0.7) for a, b in made.integers(0, n, (n // 2, 2)) if a != b]

        def cost(kept):
            lost = sum(abs(supply) for supply, keep in zip(supplies, kept) if keep != (supply > 0))
            return lost + sum(capacity for a, b, capacity in edges if kept[a] != kept[b])

        assert cost(minimum_cut(supplies, edges)) == pytest.approx(min(map(cost, product([True, False], repeat=n))))


def test_stray_quotes_in_tags():
    assert main_text(f"<article><p data-x=it's>{STORY} It's fine.</p><p class=\"a\"\">Second.</p></article>") == f"{STORY} It's fine. Second."


def test_short_items_between_paragraphs_stay():
    items = "".join(f"<li>Item {k}</li>" for k in range(6))
    assert main_text(f"<body><p>{STORY}</p><ul>{items}</ul><p>{STORY}</p></body>") == " ".join([STORY, *[f"Item {k}" for k in range(6)], STORY])


@pytest.mark.parametrize("page", ["<a " * 350_000, "<p>x" + "<a x='" * 200_000, "<a =" * 250_000 + ">", "<tr><td>cell</td>" * 20_000, "<table>" + "<tr><td>cell<td><a href=x>link</a>" * 10_000])
def test_large_odd_pages_end_soon(page):
    began = time.process_time()
    main_text(page)
    assert time.process_time() - began < 20


def test_null_pages_and_repeated_rows(spark):
    rows = [(1, None, None), (2, "u", PAGE), (2, "u", PAGE)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(row.n_chars for row in got)[0] == 0 and len(got) == 3


def test_archives_round_trip(spark):
    large = "é\r\n\r\nWARC/1.0\r\n" * 200
    pages = [(1, "http://b.example.com/x", large), (2, "http://www.a.example.com/", "small"), (3, None, None), (4, "http://a.example.com/", large), (5, "bad\r\nurl", "small"), (6, "http://[", large)]
    frame = spark.createDataFrame([(*page, "2024-01-01T00:00:00Z") for page in pages], "page_id long, url string, html string, captured_at string")
    rows = archive_pages(frame).collect()
    got = {row.page_id: row for row in rows}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {k: row.refers_to for k, row in got.items()} == {1: 6, 2: None, 3: None, 4: 6, 5: None, 6: None}
    assert [row[:3] for row in rows] == sorted(row[:3] for row in rows)
    assert archive_pages(frame.limit(0)).count() == 0


def test_repeated_pages_keep_a_record_each(spark):
    rows = [(1, "u", "x" * 2000, "t"), (2, "u", "x" * 2000, "t")] * 3
    got = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string, captured_at string")).collect()
    assert sorted((row.page_id, row.record_type, row.refers_to or 0) for row in got) == [(1, "revisit", 2)] * 3 + [(2, "response", 0)] * 3


def test_runs_merge_in_order():
    runs = [[(k, 0, n) for k in range(n, 40, n + 1)] for n in range(7)]
    for n in range(8):
        assert list(merge_runs(runs[:n])) == sorted(row for run in runs[:n] for row in run)


def test_url_keys_sort_a_site_together():
    assert url_key("https://www.News.example.com:80/A?b=1#c") == "com,example,news)/a?b=1"
