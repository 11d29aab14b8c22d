"""Main-text extraction and web archives."""

from __future__ import annotations

import gzip
import io
import itertools
import random
from hashlib import sha1

from hedonic.llm.html_extraction import extract_text, main_text, minimum_cut
from hedonic.llm.warc import parse_records, resolved_records, write_archives
from hedonic.storage import new_output_path

PROSE = "This paragraph goes on for long enough to be read as ordinary prose, with <b>bold</b>ness &amp; a <a href=x>link</a>."
PAGE = f"""<html><head><title>T</title></head><body class="has-sidebar"><div id="header"><a href=/>Home</a></div>
<div class="cookie-notice">We use cookies to make this site work better for all of you, and you agree by using it.</div>
<div class="content"><h1>A Title</h1><p>{PROSE}<p>Short.<p>{PROSE}<script>var x = "<p>no</p>"</script><form>Your mail</form></div>
<div class="comments"><p>Great article, I really enjoyed reading all of this long text, thank you so much!</p></div></body></html>"""


def test_article_without_its_surroundings():
    prose = "This paragraph goes on for long enough to be read as ordinary prose, with boldness & a link."
    assert main_text(PAGE) == f"A Title {prose} Short. {prose}"
    assert main_text("<nav>Home</nav><article><h1>Er.</h1><p>Is&nbsp; it<br>so?<p>&am") == "Er. Is it so? &am"
    assert main_text("<nav>Home</nav><article><p>Yes.</p><p") == "Yes."
    assert main_text(None) == main_text("") == main_text("<!-- <p>x") == main_text("</p></div><") == ""


def test_head_without_end_tag():
    assert main_text("<html><head><title>T</title><body><article><p>Yes.") == "Yes."
    assert main_text("<head><title>T</title><style>p {}</style><article><p>Yes.</article>") == "Yes."
    assert main_text(f"<head><title>T</title>{PROSE}") == main_text(PROSE) != ""
    assert main_text("<head><noscript><p>No</p></noscript><title>T</title></head><article><p>Yes.</article>") == "Yes."


def test_wrapper_around_the_article_is_no_boilerplate():
    prose = main_text(f"<p>{PROSE}")
    comments = f"<div class=comments>{f'<article><p>{PROSE}</article>' * 20}</div>"
    for wrapper in ("div class='site has-sidebar'", "div class='post no-comments'", "div class='sidebar layout'", "form action=/page"):
        end = f"</{wrapper.split()[0]}>"
        assert main_text(f"<nav>Home</nav><{wrapper}><article><p>Yes.</article>{end}") == "Yes."
        assert main_text(f"<nav>Home</nav><{wrapper}><main><p>Yes.</main>{end}") == "Yes."
        assert main_text(f"<nav>Home</nav><{wrapper}>{f'<p>{PROSE}' * 30}{end}") == " ".join([prose] * 30)
        assert main_text(f"<{wrapper}><article>{f'<p>{PROSE}' * 3}</article>{comments}{end}") == " ".join([prose] * 3)
    assert main_text(f"<article>{f'<p>{PROSE}' * 3}{comments}</article>") == " ".join([prose] * 3)
    assert main_text(f"<div hidden>{f'<p>{PROSE}' * 30}</div>") == ""


def test_less_than_sign_in_the_last_text():
    assert main_text("<article><p>if a < b then c") == "if a < b then c"
    assert main_text("<article><p>if 1 <2 then c <p class=") == "if 1 <2 then c"


def test_comments_end_where_browsers_end_them():
    for before in ("<style><!-- p{} </style>", "<!-- x --!>", "<p title='<!--'></p>", "<!-->", "<!--->", "<!-- a -- b -->", "<!-- <p>no</p> -->"):
        assert main_text(f"{before}<article><p>Yes.</article>") == "Yes.", before
    assert main_text("<article><p>Yes.</p><!-- no <p>end") == "Yes."


def test_a_name_is_one_cost_among_others():
    prose = main_text(f"<p>{PROSE}")
    for name in ("section id='social-history'", "div class='share-story'"):
        end = f"</{name.split()[0]}>"
        assert main_text(f"<article><p>{PROSE}</p><{name}><p>{PROSE}</p>{end}</article>") == f"{prose} {prose}", name
    for name in ("comments", "related-posts", "cookie-notice", "newsletter signup"):
        assert main_text(f"<article><p>{PROSE}</p><div class='{name}'><p>{PROSE}</p></div></article>") == prose, name


def test_links_and_formulas_of_an_article_stay():
    assert main_text("<nav><a href=/>Home</a></nav><article><p><a href=x>The whole report</a></article>") == "The whole report"
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert main_text(f"<article><p>So {formula} holds.</article>") == "So x=2 holds."


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(50):
        balance = [rng.uniform(-3, 3) for _ in range(7)]
        edges = [(i, j, rng.uniform(0, 2)) for i, j in itertools.combinations(range(7), 2) if rng.random() < 0.5]

        def cost(dropped, balance=balance, edges=edges):
            own = sum(max(b, 0) if d else max(-b, 0) for b, d in zip(balance, dropped))
            return own + sum(w for i, j, w in edges if dropped[i] != dropped[j])

        least = min(map(cost, itertools.product((False, True), repeat=7)))
        assert abs(cost(minimum_cut(balance, edges)) - least) < 1e-6


def test_extracts_every_row(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (2, None, None, "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted(r["n_chars"] for r in got) == [0, 0, len(main_text(PAGE))]


def test_archives_give_back_every_page(spark):
    big, bigger = "é\r\n\r\nWARC/1.1\r\n" * 200, "x" * 5000
    pages = {1: big, 2: big, 3: "small", 4: "small", 5: None, 6: bigger, 7: big, 8: ""}
    rows = [(i, f"http://example.com/{i}" if i % 2 else None, h, "x") for i, h in pages.items()]
    path = new_output_path(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, record_type string"), path)
    got = {r["page_id"]: r for r in resolved_records(spark, path).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {i: 7 if i in (1, 2) else None for i in pages}
    for i, html in pages.items():
        payload = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), sha1(payload).hexdigest())
        assert got[i]["sound"] and got[i]["url"] == (f"http://example.com/{i}" if i % 2 else None)


def test_archives_of_no_pages(spark):
    path = new_output_path(spark, "test-archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert resolved_records(spark, path).count() == 0


def test_repeated_and_large_pages(spark, monkeypatch):
    """One record comes back for each row, revisits name their original's record, and no archive exceeds its bytes."""
    monkeypatch.setattr("hedonic.llm.warc.ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr("hedonic.llm.warc.ARCHIVE_RECORDS", 10)
    big = "x" * 9000
    rows = [(1, None, big), (2, None, big), (2, None, big), (3, None, "y" * 8000), (None, None, None), *((i, None, "small") for i in range(10, 30))]
    path = new_output_path(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    got = resolved_records(spark, path).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["payload_bytes"]) for r in got) == sorted(
        (i or 0, "revisit" if i == 1 else "response", len(h or "")) for i, _, h in rows
    )
    archives = [bytes(r["content"]) for r in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).collect()]
    records = [list(parse_records(gzip.open(io.BytesIO(a)))) for a in archives]
    assert max(sum(len(payload) for _, payload in own) for own in records) <= 20_000
    headers = [h for own in records for h, _ in own]
    original = {h["warc-record-id"] for h in headers if h.get("warc-page-id") == "2"}
    assert {h["warc-refers-to"] for h in headers if h["warc-type"] == "revisit"} == original and len(original) == 1
