"""Derive metadata and plain-text records from WARC response records.

Each response gives a metadata record with the source's headers and digests, and, if it
holds text, a conversion record with the plain text. Both refer to the response by its
record id. Their own ids are derived from it, so a task that runs again writes the same
records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript|head)\b.*?</\1\s*>", re.DOTALL | re.IGNORECASE)
BREAK = re.compile(r"<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre)|br)\b[^>]*>", re.IGNORECASE)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address")  # carried over to the derived records
FIELDS = "record_id string, refers_to string, warc_type string, target_uri string, source_digest string, block_digest string, text string, record string"


def plain_text(markup: str) -> str:
    """The visible text of an HTML page, one line per block."""
    text = TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", markup)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line and the named fields of a header block."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    return first, [(k.strip(), v.strip()) for k, found, v in (line.partition(":") for line in lines) if found]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def inflated(body: bytes, encoding: str) -> bytes:
    """The body without one content encoding. Some crawlers store it decoded already under its old header."""
    if encoding in ("", "identity") or "gzip" in encoding and body[:2] != b"\x1f\x8b":
        return body
    if "gzip" in encoding:
        return gzip.decompress(body)
    if encoding != "deflate":
        raise ValueError(f"unknown content encoding {encoding}")
    try:
        return zlib.decompress(body)
    except zlib.error:  # many servers leave out the zlib header
        return zlib.decompress(body, -zlib.MAX_WBITS)


def payload(body: bytes, fields: dict[str, str]) -> bytes | None:
    """The body without transfer and content encoding; None if it can't be decoded."""
    if "chunked" in fields.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while (found := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at)) and int(found[1], 16):
            at = found.end() + int(found[1], 16)
            parts.append(body[found.end():at])
            at += 2
        body = b"".join(parts) or body
    try:
        for encoding in reversed(fields.get("content-encoding", "").lower().split(",")):
            body = inflated(body, encoding.strip()) if body else body
        return body
    except (OSError, EOFError, ValueError, zlib.error):
        return None


def write_record(kind: str, source: dict[str, str], content_type: str, text: str) -> dict[str, str]:
    """A derived record of the response with the headers ``source``."""
    refers_to, block = source.get("WARC-Record-ID", ""), text.encode()
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {refers_to}')}>"
    lines = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", refers_to),
             *[(k, source[k]) for k in KEPT if k in source], ("WARC-Block-Digest", digest(block)),
             ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in lines)
    return {"record_id": own, "refers_to": refers_to, "warc_type": kind, "target_uri": source.get("WARC-Target-URI"),
            "source_digest": source.get("WARC-Payload-Digest"), "block_digest": digest(block), "text": text,
            "record": f"WARC/1.0\r\n{head}\r\n{text}\r\n\r\n"}


def derive(record: bytes) -> list[dict[str, str]]:
    """The metadata record of a response, and its conversion record if the response holds text that can be decoded."""
    head, found, block = record.partition(b"\r\n\r\n")
    version, fields = headers(head)
    names = {k.lower(): k for k in (*KEPT, "WARC-Type", "WARC-Record-ID", "WARC-Payload-Digest", "WARC-Block-Digest", "Content-Length")}
    source = {names.get(k.lower(), k): v for k, v in fields}
    if not found or not version.startswith("WARC/") or source.get("WARC-Type", "").lower() != "response":
        return []
    if source.get("Content-Length", "").isdigit():
        block = block[:int(source["Content-Length"])]
    top, _, body = block.partition(b"\r\n\r\n")
    status, sent = headers(top)
    by_name = {k.lower(): v for k, v in sent}
    if "WARC-Payload-Digest" not in source:
        source["WARC-Payload-Digest"] = digest(body)
        fields.append(("WARC-Payload-Digest", digest(body)))
    notes = [("http-status-line", status), *[(f"http-header-{k.lower()}", v) for k, v in sent],
             *[(f"source-{k.lower()}", v) for k, v in fields]]
    out = [write_record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in notes))]
    kind = by_name.get("content-type", "text/html").lower()
    plain = payload(body, by_name) if "html" in kind or kind.startswith("text/") else None
    if plain is not None:
        charset = re.search(r"charset=[\"']?([\w-]+)", kind)
        try:
            text = plain.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = plain.decode("utf-8", "replace")
        out.append(write_record("conversion", source, "text/plain; charset=utf-8", plain_text(text) if "html" in kind else text))
    return out


def derivatives(responses: DataFrame, key: str) -> DataFrame:
    """The derived records of each row of ``key, record`` (a whole response record in bytes).

    Columns: the key, ``record_id, refers_to, warc_type, target_uri, source_digest,
    block_digest, text`` and ``record``, the whole derived record. Rows whose record is null,
    damaged in its header or not a response give nothing. Repeated rows give repeated records.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], pa.string()) for f in FIELDS.split(", ")])
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                at, rows = [], []
                for i, record in enumerate(batch.column(1).slice(a, 256)):
                    found = derive(record.as_py()) if record.is_valid else []
                    rows += found
                    at += [a + i] * len(found)
                made = pa.RecordBatch.from_pylist(rows, schema=schema)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *made.columns], names=[key, *schema.names])

    kind = responses.schema[key].dataType.simpleString()
    return responses.select(key, F.col("record").cast("binary")).mapInArrow(run, f"`{key}` {kind}, {FIELDS}")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the derived records as compressed WARC files, one or more for each partition."""
    # Each record ends in a line break, which the text writer puts back.
    records.select(F.regexp_replace("record", r"\n\z", "")).write.text(path, compression="gzip")
