import base64
import gzip
import hashlib
import io

from postflow.llm import warc
from postflow.session import fresh_dir

PAGES = [(5, "http://a.example/x?y=1#z", "<p>same</p>"), (2, "http://b.example", "<p>same</p>"), (9, None, None),
         (7, "http://c.example/\r\nWARC-Type: fake", ""), (1, "u", "WARC/1.1\r\n\r\n\r\n\r\nContent-Length: 9\r\n\r\n" * 50),
         (3, "http://d.example/", "é\x00😀" * 200_000), (2, "http://b.example", "<p>same</p>")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def archived(spark, pages, **options):
    path = fresh_dir(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string, digest string"), path, **options)
    return warc.read_archives(spark, path)


def test_captures_come_back_whole(spark):
    out = warc.assemble(archived(spark, [(*p, "own") for p in PAGES])).collect()
    assert len(out) == len(PAGES)
    got = sorted((int(r.metadata.fields["page-id"]), r.response.record_type, r.metadata.fields.get("refers-to-page-id"),
                  r.response.payload_digest, int(r.response.fields["content-length"])) for r in out)
    want = {5: ("revisit", "2"), 9: ("revisit", "7")}
    assert got == sorted((i, *want.get(i, ("response", None)), digest(h), len((h or "").encode())) for i, _, h in PAGES)
    texts = {int(r.metadata.fields["page-id"]): bytes(r.response.payload).decode() for r in out}
    assert all(texts[i] == (h or "") for i, _, h in PAGES if i not in want)
    assert all(r.request.concurrent_to == r.response.record_id for r in out)
    assert {r.target_uri for r in out if r.metadata.fields["page-id"] == "9"} == {None}


def test_small_payloads_are_always_kept(spark):
    records = archived(spark, [(*p, "own") for p in PAGES], min_revisit_bytes=12)
    assert records.where("record_type = 'revisit'").count() == 0
    assert archived(spark, []).count() == 0


def test_members_for_each_record():
    one = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: text/plain\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    stream = io.BufferedReader(warc._Inflated(gzip.compress(one) + gzip.compress(one.replace(b"abc", b"xyz"))))
    assert [r["payload"] for r in warc.parse_records(stream)] == [b"abc", b"xyz"]
