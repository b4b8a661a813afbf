"""WARC derivatives of made-up response records."""

from __future__ import annotations

import glob
import gzip
import tempfile
import zlib

from ledgerwatch.llm import warc

PAGE = "<html><head><title>no</title></head><body><p>A &amp; b<br>c</p><script>x</script><!-- y --><div>é</div></body></html>"


def response(number, body, headers="Content-Type: text/html", kind="response"):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{number}>\r\nWARC-Target-URI: http://a/{number}\r\n"
            f"WARC-Payload-Digest: {warc.digest(body)}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_derivatives(spark):
    body = PAGE.encode()
    chunked = b"5\r\n" + body[:5] + b"\r\n" + f"{len(body) - 5:x}\r\n".encode() + body[5:] + b"\r\n0\r\n\r\n"
    rows = [(1, response(1, body)), (2, response(2, gzip.compress(body), "Content-Type: text/html\r\nContent-Encoding: gzip")),
            (3, response(3, chunked, "Content-Type: text/html\r\nTransfer-Encoding: chunked")), (4, response(4, b"\x00\x01", "Content-Type: image/png")),
            (5, None), (6, b"damaged"), (7, response(7, body, kind="request")), (8, response(8, b"")), (9, response(9, b"<p>x" * 300_000))]
    df = spark.createDataFrame(rows, "page_id long, record binary")
    got = warc.derivatives(df, "page_id").collect()
    assert sorted((r.page_id, r.warc_type[0]) for r in got) == [(1, "c"), (1, "m"), (2, "c"), (2, "m"), (3, "c"), (3, "m"), (4, "m"), (8, "c"), (8, "m"), (9, "c"), (9, "m")]
    assert {r.text for r in got if r.warc_type == "conversion" and r.page_id < 4} == {"A & b\nc\né"}
    for r in got:
        head, _, block = r.record.encode().partition(b"\r\n\r\n")
        fields = dict(warc.headers(head)[1])
        assert fields["WARC-Refers-To"] == r.refers_to == f"<urn:x:{r.page_id}>"
        assert block[:int(fields["Content-Length"])] == r.text.encode() and block.endswith(b"\r\n\r\n")
        assert fields["WARC-Block-Digest"] == warc.digest(r.text.encode())
    assert len({r.record_id for r in got}) == len(got)
    notes = next(r.text for r in got if r.page_id == 4)
    assert "http-header-content-type: image/png" in notes and warc.digest(b"\x00\x01") in notes
    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    warc.write_warc(warc.derivatives(df, "page_id"), path)
    files = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/*.gz"))
    assert len(files) == sum(len(r.record.encode()) for r in got)
    assert warc.derivatives(df.limit(0), "page_id").count() == 0


def test_content_encodings():
    body, html = PAGE.encode(), "Content-Type: text/html\r\nContent-Encoding: "
    raw = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    raw = raw.compress(body) + raw.flush()
    texts = lambda data, encoding: [r["text"] for r in warc.derive(response(1, data, html + encoding)) if r["warc_type"] == "conversion"]
    for data, encoding in ((zlib.compress(body), "deflate"), (raw, "deflate"), (body, "gzip"), (gzip.compress(raw), "deflate, gzip"), (body, "identity")):
        assert texts(data, encoding) == ["A & b\nc\né"]
    # Made-up bytes in place of a brotli stream, and a damaged one.
    assert texts(b"\x8b\x02\x80abc", "br") == texts(b"\xff\xff\xff", "deflate") == texts(gzip.compress(body)[:-20], "gzip") == []


def test_repeated_headers_are_all_kept():
    record = response(1, b"x").replace(b"WARC-Target-URI", b"WARC-Protocol: h2\r\nWARC-Protocol: tls/1.3\r\nWARC-Target-URI", 1)
    notes = warc.derive(record)[0]["text"]
    assert "source-warc-protocol: h2" in notes and "source-warc-protocol: tls/1.3" in notes
