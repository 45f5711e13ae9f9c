import hashlib
import random

from courtbase.llm import archives
from courtbase.llm.common import working_path


def read_back(spark, rows, range_bytes):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = working_path(spark, "test-archives")
    archives.write_archives(pages.coalesce(1), path)
    return {r.record_id: r for r in archives.read_archives(spark, path, range_bytes).collect()}


def test_records_inside_payloads_are_not_records(spark):
    # A payload that holds whole records, made up to look like an archive.
    inner = "WARC/1.1\r\nWARC-Record-ID: <fake>\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"
    rows = [(i, f"http://a.example/{i}", f"<p>{i}</p>" + inner * (i % 7) + "é" * i) for i in range(60)]
    for range_bytes in (700, 5000, 1 << 20):
        found = read_back(spark, rows, range_bytes)
        assert len(found) == len(rows)
        for i, url, html in rows:
            r = found[f"<urn:page:{i}>"]
            assert (r.payload, r.target_uri) == (html.encode(), url)
            assert r.payload_digest == hashlib.sha1(html.encode()).hexdigest()


def test_revisits_and_odd_pages(spark):
    long, short = "x" * 1000, "y" * 999
    rows = [(1, "a", long), (2, None, long), (3, "b\r\nc: d", long), (4, "e", short), (5, "e", short), (6, "f", None), (None, "g", "")]
    found = read_back(spark, rows, 1 << 20)
    kinds = {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()}
    assert kinds == {
        "<urn:page:1>": ("revisit", "<urn:page:3>", 1000),
        "<urn:page:2>": ("revisit", "<urn:page:3>", 1000),
        "<urn:page:3>": ("response", None, 1000),
        "<urn:page:4>": ("response", None, 999),
        "<urn:page:5>": ("response", None, 999),
        "<urn:page:6>": ("response", None, 0),
        "<urn:page:>": ("response", None, 0),
    }
    assert found["<urn:page:1>"].payload_digest == hashlib.sha1(long.encode()).hexdigest()


def test_pages_after_one_with_a_long_url(spark):
    urls = ["a", "data:text/plain," + "x" * (64 << 10), "b", "data:text/plain," + "y" * 300_000, "c"]
    rows = [(i, url, f"<p>{i}</p>") for i, url in enumerate(urls)]
    for range_bytes in (50_000, 1 << 20):
        found = read_back(spark, rows, range_bytes)
        assert {k: (r.target_uri, r.payload) for k, r in found.items()} == {
            f"<urn:page:{i}>": (url, html.encode()) for i, url, html in rows
        }


def test_headers_that_run_into_each_other(tmp_path):
    # Text made up to look like many records without an end, in time that grows with its size.
    draw = random.Random(2)
    parts = ["WARC/1.1\r\n", "WARC/1.0\r\n", "Content-Length: 3", "Content-Length: 10\r\n", "\r\n", "\r\n\r\n", "abc", "x: y\r\n"]
    texts = ["".join(draw.choices(parts, k=40)) for _ in range(300)]
    for i, text in enumerate(texts):
        path = tmp_path / str(i)
        path.write_bytes(text.encode())
        with archives._open(str(path)) as file:
            header = None
            for at in reversed(list(archives._candidates(file, 0, len(text)))):
                header = archives._header(file, at, header)
                alone = archives._header(file, at)
                assert archives._successor(file, header) == archives._successor(file, alone)


def test_a_page_of_false_headers(spark):
    rows = [(1, "a", "WARC/1.1\r\n" * 100_000), (2, "b", "<p>")]
    found = read_back(spark, rows, 1 << 20)
    assert {k: r.payload.decode() for k, r in found.items()} == {f"<urn:page:{i}>": html for i, _, html in rows}


def test_no_pages(spark):
    assert read_back(spark, [], 1000) == {}
