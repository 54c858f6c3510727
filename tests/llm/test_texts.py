"""Token files, archives, page extraction, nearest vectors and toxicity."""

import base64
import gzip
import hashlib
import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardstar.llm import archives, extraction, nearest, token_files, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_come_back_from_files(documents, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 500)
    with open(TOKENIZER, encoding="utf-8") as file:
        segments = token_files.write_segments(documents, file.read())
    assert segments.count() > 1
    found = sorted(map(tuple, token_files.read_documents(segments).collect()))
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for r in documents.orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected


@pytest.mark.parametrize("ids", [[7], [5] * 3000, list(range(3000)), [0, 49407] * 700])
def test_segment_round_trip(ids):
    documents = [np.array(ids, np.uint32), np.array([2], np.uint32)]
    row = token_files.encode_segment([1, 2], documents) | {"part": 0, "segment": 0}
    assert token_files.decode_segment(row).tolist() == ids + [2]


def test_damaged_block_is_found():
    row = token_files.encode_segment([1], [np.arange(5000, dtype=np.uint32)]) | {"part": 0, "segment": 0}
    words = bytearray(row["words"])
    words[100] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment(row | {"words": bytes(words)})


def arc_file(records, version=1):
    """An ARC file made up for the test."""
    middle = b" 200 - - 0 a.arc " if version == 2 else b" "
    head = f"{version} 0 test\nfields\n".encode()
    out = b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain" + middle + b"%d\n" % len(head) + head + b"\n"
    for url, block in records:
        out += url + b" 10.0.0.1 19990203040506 text/html" + middle + b"%d\n" % len(block) + block + b"\n"
    return out


def test_archives_convert_and_read_back(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    odd = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n"  # not text, and looks like another record
    (tmp_path / "one.arc").write_bytes(arc_file([(b"http://a/1", http + odd), (b"http://a/b c", http), (b"http://a/3", b"raw")]))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc_file([(b"http://a/4", http + odd), (b"http://a/5", http)], 2)))
    (tmp_path / "none.arc").write_bytes(b"")
    (tmp_path / "cut.arc").write_bytes(arc_file([(b"http://a/6", http + b"whole"), (b"http://a/7", http + b"cut")])[:-4])
    records = archives.read_arc(archives.archive_files(spark, str(tmp_path)))
    written = archives.write_warc(records, F.col("url"))
    found = {r["url"]: tuple(r)[1:] for r in archives.read_warc(archives.archive_files(spark, written)).collect()}
    digest = lambda x: base64.b32encode(hashlib.sha1(x).digest()).decode()
    assert found == {
        "http://a/1": ("revisit", len(odd), digest(odd), "http://a/4"),
        "http://a/4": ("response", len(odd), digest(odd), None),
        "http://a/b c": ("response", 0, digest(b""), None), "http://a/5": ("revisit", 0, digest(b""), "http://a/b c"),
        "http://a/3": ("resource", 3, digest(b"raw"), None), "http://a/6": ("response", 5, digest(b"whole"), None)}
    assert records.where("problem IS NOT NULL").select("url", "problem").collect() == [("http://a/7", "cut off")]


def test_damaged_archives_keep_their_other_records():
    http = b"HTTP/1.0 200 OK\nServer: x\n\n"  # bare line feeds
    good = [(b"http://a/1", http + b"one\n\nmore"), (b"http://a/2", http + b"two"), (b"http://a/3", http + b"three")]
    read = lambda content: [(r["url"], r["payload"], r["problem"]) for r in archives.arc_records(content)]
    whole = [("http://a/1", b"one\n\nmore", None), ("http://a/2", b"two", None), ("http://a/3", b"three", None)]
    file = arc_file(good)
    assert read(file) == whole
    second = file.index(b"http://a/2")
    length = b"%d\n" % len(good[1][1])
    for wrong in (b"9999\n", b"3\n", b"x\n"):
        damaged = file[:second] + file[second:].replace(length, wrong, 1)
        assert read(damaged)[0] == whole[0] and read(damaged)[-1] == whole[2]
        assert [x[2] is None for x in read(damaged)] == [True, False, True]
    assert read(file.replace(b"http://a/2 10.0.0.1 19990203040506 text/html", b"http://a/2"))[2] == whole[2]
    assert read(file.replace(b"\n1 0 test", b"\n7 0 test")) == whole  # an unknown version
    packed = b"".join(gzip.compress(x) for x in (file[:second], file[second:]))
    assert read(packed) == whole and read(packed[:-20])[0] == whole[0]


def test_warc_dates():
    assert archives.warc_date("19990203040506") == "1999-02-03T04:05:06Z"
    assert archives.warc_date("199902") == "1999-02-01T00:00:00Z"


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/>Home, news, sport, weather</a></ul></nav><div class="cookie-notice">We use cookies, sorry.</div>
{article}<div id="comments"><p>Great, really great, article, thanks a lot for it.</p></div>
<aside>Also, read, this, other, story</aside><form>Name, address, mail <input></form><footer>(c), us</footer></body></html>"""


@pytest.mark.parametrize("open_tag, close_tag", [("<article>", "</article>"), ('<div class="story">', "</div>")])
def test_article_without_its_surroundings(open_tag, close_tag):
    article = (f"{open_tag}<h2>Head &amp; line</h2><p>First, a long\n  sentence, with <b>bold</b> words,"
               f" and <a href=x>a link</a>.<p>Second &lt;b&gt; one, with<br>a break.<script>var x='<p>';</script>"
               f"<ul><li>point<li>other</ul>{close_tag}")
    assert extraction.main_text(PAGE.format(article=article)) == (
        "Head & line\nFirst, a long sentence, with bold words, and a link.\nSecond <b> one, with a break.\npoint\nother")


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>Lone text"), (4, "<nav>Only, menus</nav>"),
                                   (5, "<div>" * 20_000 + "deep" + "</p>" * 9)], "page_id long, html string")
    assert [r["text"] for r in extraction.extracted(pages).orderBy("page_id").collect()] == ["", "", "Lone text", "", "deep"]


@pytest.mark.parametrize("wrapper", [
    'div style="overflow:hidden"', 'div class="layout has-sidebar"', 'div class="content-sidebar-wrap"', "form action='/'",
    'div class="widget"', 'div data-role="x" title="id=menu"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrapped_articles_stay(wrapper, inner):
    html = (f"<body><{wrapper}><{inner}><p>A first paragraph, of some length.</p><p>See the <a href='/hidden-gems'>gems</a> "
            f"of the town.</p></{inner}></{wrapper.split()[0]}><footer>Imprint</footer></body>")
    assert extraction.main_text(html) == "A first paragraph, of some length.\nSee the gems of the town."


LONG = "<p>" + "A long paragraph, with commas, of the story, " * 9 + "ends.</p>"


@pytest.mark.parametrize("page", [
    "<div>{long}</div><div><p>Short one.</p></div><h4>Head</h4><ul><li>point</ul><table><tr><td>cell</table>"
    "<blockquote>Quote</blockquote>",
    "<article>{long}</article><article><p>Short one.</p></article><article><h4>Head</h4>point<p>cell<p>Quote</article>",
    "<main><p>Short one.</p><div><h4>Head</h4><article>{long}</article></div><p>point<p>cell<p>Quote</main>"])
def test_short_siblings_stay(page):
    html = f"<body>{page.format(long=LONG)}<div><a href=/>Other, story</a></div><footer>Imprint</footer></body>"
    text = extraction.main_text(html).split("\n")
    assert sorted(x for x in text if len(x) < 100) == ["Head", "Quote", "Short one.", "cell", "point"]
    assert len(text) == 6


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(3).tolist()) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(400)]  # many equal vectors, so many ties
    rows += [(2000, None), (2050, [1.0, None] * 4), (2100, [float("nan")] * 8), (2150, [float("inf")] * 8), (2200, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 50 == 0
    found = nearest.top_products(nearest.whole_vectors(table), asks, part_rows=200, block_queries=10).collect()
    ids, vectors = np.arange(1100), np.floor(256 * np.array([v for _, v in rows[:1100]])).astype(int)
    expected = []
    for q in range(0, 1100, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert nearest.top_products(nearest.whole_vectors(table.limit(0)), asks).collect() == []


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abdeghiklmnorstu"), 6)) for _ in range(400)]
    rows = []
    for i in range(600):  # made-up texts; the toxic ones hold insults or words that begin alike
        text = list(rng.choice(words, 30))
        if i % 4 == 0:
            text[5:5] = ["you", "idiot", "stupid"] if i % 8 else [f"zzgrob{x}" for x in "abc"]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), ~toxicity.held_out(), trees=5)
    scored = model.scored(docs.where(toxicity.held_out())).collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in scored) >= 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "x " * 100_000, 9)], "doc_id long, text string, _raw int")
    odd = odd.selectExpr("*", "1 AS _features", "'x' AS _MARGIN", "2 AS _score", "'y' AS score")
    assert all(0 <= r["score"] <= 1 and (r["_raw"], r["_features"], r["_MARGIN"], r["_score"]) == (9, 1, "x", 2)
               for r in model.scored(odd).collect())
    none = toxicity.fit(docs, docs.select("doc_id", "toxic").limit(0), ~toxicity.held_out())
    assert {r["score"] for r in none.scored(odd).collect()} == {0.0}


@pytest.mark.parametrize("name", [
    "comment-section", "reader-comments", "post-comments", "ad-banner", "cookie-bar", "site-notice", "newsletter-signup",
    "sidebar-left", "commentSection", "page_footer"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_surroundings_named_in_parts_go(name, tag):
    html = (f'<body><{tag}><h1>Head</h1><p>A first paragraph, of some length, about the town.</p><p>The second, shorter one.</p>'
            f'</{tag}><div class="{name}"><p>Not part, of it.</p></div></body>')
    assert extraction.main_text(html) == "Head\nA first paragraph, of some length, about the town.\nThe second, shorter one."


def test_parts_of_an_article_stay():
    html = ('<article><header class="entry-header"><h1>Head</h1></header><p class="has-ads">First, long paragraph.</p>'
            '<h2 class="section-header">Next</h2><div class="notice-board"><p>Second, long paragraph.</p></div>'
            '<section class="reader-comments"><p>Nice, thanks.</p></section></article>')
    assert extraction.main_text(html) == "Head\nFirst, long paragraph.\nNext\nSecond, long paragraph."


@pytest.mark.parametrize("page", [
    "<b>" * 100_000 + "deep" + "</i>" * 100_000, "<i><div>" + "<b>x" * 50_000 + "</i>" * 50_000, "<a title='>x" * 100_001,
    "<div>x" * 100_000, "<p title=\"" * 100_001 + ">", "<a b" * 100_000, "<!-- <b " * 100_000, "<! <? " * 100_000])
def test_broken_pages_take_linear_time(page):
    started = time.process_time()
    extraction.main_text(page)
    assert time.process_time() - started < 4


def test_signs_in_quotes():
    assert extraction.main_text("<p title='a > b'>One, two.</p><p title=\"it's\">Three.</p>") == "One, two.\nThree."
    assert extraction.main_text("<p title='a>One, two.</p><p>Three.") == "One, two.\nThree."
