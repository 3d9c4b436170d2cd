import hashlib

from tidepool.llm.web_archive import find_entries, read_captures, url_key, write_archives, write_index

PAGES = [
    (1, "http://a.example.com/x", "same" * 300), (2, "https://b.example.com:80/?q=1", "same" * 300), (3, None, "same" * 300),
    (4, "http://A.example.com/x#part", "short"), (5, "http://a.example.com/y", "short"), (6, "bad url\n", None), (7, "", "é\r\n\r\n漢" * 900),
]
SCHEMA = "page_id bigint, url string, html string"


def test_round_trip_with_revisits(spark, scratch):
    entries = write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), scratch)
    got = {r["page_id"]: r for r in read_captures(find_entries(write_index(entries, scratch), scratch), scratch).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 2)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert row["payload"] == (None if revisit else payload)


def test_look_up_by_url_over_many_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr("tidepool.llm.web_archive.BLOCK_LINES", 7)
    pages = [(i, f"http://h{i % 10}.example.org/{i // 2}", f"page {i}") for i in range(300)]
    directory = write_index(write_archives(spark.createDataFrame(pages, SCHEMA), scratch), scratch)
    urls = ["http://h4.example.org/52", "http://h9.example.org/149", "http://h0.example.org/none"]
    got = read_captures(find_entries(directory, scratch, urls), scratch).collect()
    assert sorted(r["page_id"] for r in got) == [i for i, u, _ in pages if u in urls]


def test_keys_keep_a_domain_together():
    assert url_key("https://me@News.Example.com:8080/a?b#c") == "com,example,news)/a?b"
    assert url_key("http://example.com") == "com,example)/" and url_key(None) == url_key("") == ""


def test_empty_table(spark, scratch):
    directory = write_index(write_archives(spark.createDataFrame([], SCHEMA), scratch), scratch)
    assert read_captures(find_entries(directory, scratch), scratch).count() == 0
