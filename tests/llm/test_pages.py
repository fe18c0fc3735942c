"""Web archives and main text, on small pages that are made up here."""

import base64
import hashlib
import io

import pytest

from edscoring.llm import main_text, web_archives

PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (2, None, None),
    (3, "http://a.example/\r\n3", "<p>same</p>"),
    (4, "http://a.example/4", ""),
    (5, "http://b.example/5", "ä" * 100_000),
]
DATE = "2020-01-01T00:00:00Z"
SCHEMA = "page_id bigint, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    archives = web_archives.write_archives(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path))
    found = {r.page_id: tuple(r)[1:] for r in web_archives.read_archives(archives).collect()}
    first = {1: None, 2: None, 3: 1, 4: 2, 5: None}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = "revisit" if first[page_id] else "response"
        assert found[page_id] == (len(payload), digest, kind, first[page_id])


def test_repeated_ids_keep_their_own_payloads(spark, tmp_path):
    pages = [(1, "same"), (2, "same"), (2, "own"), (2, "own"), (3, "own"), (None, "same"), (None, None)]
    given = spark.createDataFrame([(k, None, html, "x") for k, html in pages], SCHEMA + ", sha1 string")
    archives = web_archives.write_archives(given, str(tmp_path))
    digest = lambda text: web_archives.sha1_base32(text.encode())
    found = [(r.page_id, r.payload_digest, r.refers_to) for r in web_archives.read_archives(archives).collect()]
    expected = [(1, "same", None), (2, "same", 1), (2, "own", None), (2, "own", None), (3, "own", 2), (None, "same", None), (None, "", None)]
    assert sorted(found, key=str) == sorted([(k, digest(text), to) for k, text, to in expected], key=str)
    for (path,) in archives.collect():
        with open(path, "rb") as source:
            for record in web_archives.ArchiveReader(source):
                assert record.headers["warc-date"].endswith("Z")
                if record.headers["warc-type"] == "response":
                    assert digest(record.payload.decode()) == record.headers["warc-payload-digest"].removeprefix("sha1:")


def test_no_pages_give_no_archives(spark, tmp_path):
    archives = web_archives.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert archives.count() == web_archives.read_archives(archives).count() == 0


def test_reader_refuses_damaged_archives():
    digest = web_archives.sha1_base32(b"text")
    member = web_archives.record_member(1, "http://a.example", b"text", 4, digest, None, DATE)
    assert [r.payload for r in web_archives.ArchiveReader(io.BytesIO(member * 2))] == [b"text"] * 2
    changed = web_archives.record_member(1, "http://a.example", b"next", 4, digest, None, DATE)
    for damaged in (member[:-20], changed):
        with pytest.raises(web_archives.ArchiveError):
            list(web_archives.ArchiveReader(io.BytesIO(damaged)))


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><main><p>Text</p></main></div>',
        '<article class="post has-sidebar comments-open"><p>Text</p></article>',
        '<article class="post share"><p>Text</p></article><div class="related"><article><p>Next</p></article></div>',
        '<div class="page sidebar"><div class="widget"><article><p>Text</p></article></div></div><div class="ad">Buy</div>',
        '<div class="sidebar"><main class="social"><p>Text</p></main></div><div class="teaser"><article>Next</article></div>',
        '<article><p>Text</p><article class="comment"><p>Hi</p></article></article><aside><article>Next</article></aside>',
    ],
)
def test_names_do_not_hide_the_article(page):
    assert [text for text, part in main_text.page_blocks(page) if part == main_text.ARTICLE] == ["Text"]


def test_article_without_its_surroundings(spark):
    page = (
        "<html><head><title>t</title><script>'</p>'</script></head><body><nav><a href=x>Menu</a></nav>"
        "<article><h1>Head &amp; more</h1><p>One<br>two <b>three</b><p class='share'>Share</p><div class=\"comments\"><p>Hi</p></div>"
        "<p>a < b</article><div class=ad>Buy</div><footer>End</footer>"
    )
    frame = "<div>one two three four five six seven eight nine</div><div>only on page {}</div>"
    rows = [(1, "http://a.example/1", page), (2, None, None)]
    rows += [(k, f"http://b.example/{k}", frame.format(k)) for k in (3, 4)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "Head & more\n\nOne two three\n\na < b", 2: "", 3: "only on page 3", 4: "only on page 4"}
