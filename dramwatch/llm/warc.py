"""Derived WARC records: metadata and plain text of crawled responses.

Each ``response`` record gives a ``metadata`` record with what the server sent
about the page and, if it is text, a ``conversion`` record with its plain text.  Both
refer to the response by its record id and keep its target, date and payload digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_TYPE = ("array<struct<record_id:string,record_type:string,refers_to:string,"
               "target_uri:string,date:string,source_digest:string,block_digest:string,"
               "content_type:string,source_headers:map<string,string>,block:binary,record:binary>>")
_ARROW_TYPE = pa.list_(pa.struct(
    [(n, pa.string()) for n in ("record_id", "record_type", "refers_to", "target_uri", "date",
                                "source_digest", "block_digest", "content_type")]
    + [("source_headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary()),
       ("record", pa.binary())]))

_HIDDEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|head)\b)", re.I)
_ENDS = {"!--": re.compile("-->")} | {t: re.compile(rf"</{t}\s*>", re.I)
                                      for t in ("script", "style", "noscript", "template", "head")}
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|"
                     r"blockquote|pre|title|hr)\b[^<>]*>", re.I)
_TAG = re.compile(r"<[^<>]*>")
_SPACES = re.compile(r"[^\S\n]+")
_CHUNK = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_LINES = re.compile(r" ?\n[ \n]*")


def _visible(page: str) -> str:
    """The page without comments, scripts and the like; those that never end stay.

    An end that is missing once is not looked for again, so the time is linear.
    """
    parts, at, endless = [], 0, set()
    for m in _HIDDEN.finditer(page):
        kind = (m[1] or m[2]).lower()
        if m.start() < at or kind in endless:
            continue
        end = _ENDS[kind].search(page, m.end())
        if end is None:
            endless.add(kind)
            continue
        parts += page[at:m.start()], " "
        at = end.end()
    return "".join(parts) + page[at:]


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line per block element."""
    text = _TAG.sub("", _BREAKS.sub("\n", _visible(page)))
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def parse_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers by name and what follows the blank line.

    Header names keep their case; repeated headers are joined by a comma and
    lines that continue a header by a space.
    """
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        head, _, body = block.partition(b"\n\n")
    first, *lines = head.decode("utf-8", "replace").splitlines() or [""]
    headers: dict[str, str] = {}
    name = ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            headers[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        name = name.strip() if colon else ""
        if name:
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return first, headers, body


def _get(headers: dict[str, str], name: str) -> str | None:
    return next((v for k, v in headers.items() if k.lower() == name), None)


def _payload(headers: dict[str, str], body: bytes) -> bytes:
    """The page as sent, without transfer chunks and compression."""
    if "chunked" in (_get(headers, "transfer-encoding") or "").lower():
        parts, at = [], 0
        while (m := _CHUNK.match(body, at)) and (size := int(m[1], 16)):
            at = m.end() + size
            parts.append(body[m.end():at])
        body = b"".join(parts) or body
    coding = (_get(headers, "content-encoding") or "").lower()
    try:
        return gzip.decompress(body) if "gzip" in coding else zlib.decompress(body) if "deflate" in coding else body
    except (OSError, EOFError, zlib.error):
        return body


def _content(declared: str, payload: bytes) -> str | None:
    """"html", "text" (to be kept as it is) or None for anything else.

    Without a declared type the payload decides: null bytes mean it isn't text.
    """
    kind = declared.partition(";")[0].strip().lower()
    if not kind:
        start = payload[:1024].lstrip().lower()
        if b"\0" in payload[:1024]:
            return None
        return "html" if start.startswith(b"<") or b"<html" in start else "text"
    if kind in ("text/html", "application/xhtml+xml"):
        return "html"
    plain = kind.startswith("text/") or kind.endswith(("json", "xml", "javascript"))
    return "text" if plain else None


def digest(block: bytes) -> str:
    """SHA-1 in base32, the form in which WARC files give digests."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _derived(kind: str, source: dict[str, str], block: bytes, content_type: str,
             payload_digest: str, http: dict[str, str]) -> dict:
    refers_to = _get(source, "warc-record-id") or ""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    own = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to,
           "WARC-Target-URI": _get(source, "warc-target-uri"), "WARC-Date": _get(source, "warc-date"),
           "WARC-Payload-Digest": payload_digest if kind == "metadata" else None,
           "WARC-Block-Digest": digest(block), "Content-Type": content_type,
           "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in own.items() if v is not None)
    return {"record_id": record_id, "record_type": kind, "refers_to": refers_to,
            "target_uri": own["WARC-Target-URI"], "date": own["WARC-Date"],
            "source_digest": payload_digest, "block_digest": own["WARC-Block-Digest"],
            "content_type": content_type, "source_headers": list(http.items()), "block": block,
            "record": head.encode() + b"\r\n" + block + b"\r\n\r\n"}


def derive(record: bytes | None) -> list[dict]:
    """Metadata and conversion record of one response record.

    Other record types and bytes that aren't a WARC record give none.  Plain text
    is converted as it is; images and other binary content have metadata only.  A
    response without a digest gets one of its payload as received.
    """
    version, source, block = parse_headers(record or b"")
    if not version.startswith("WARC/") or (_get(source, "warc-type") or "").lower() != "response":
        return []
    length = _get(source, "content-length") or ""
    block = block[:int(length)] if length.isdecimal() else block
    status, http, body = parse_headers(block)
    payload = _payload(http, body)
    source_digest = _get(source, "warc-payload-digest") or digest(body)
    declared = _get(http, "content-type") or ""
    content = _content(declared, payload)
    charset = re.search(r"charset=[\"']?([\w.:-]+)", declared, re.I)
    try:
        page = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    fields = {"http-status": status, **{f"http-{k.lower()}": v for k, v in http.items()}}
    text = None
    if content == "html":
        text = plain_text(page)
        title = re.search(r"<title[^<>]*>([^<]*)", page, re.I)
        fields |= {"title": " ".join(html.unescape(title[1]).split()) if title else "",
                   "links": str(len(re.findall(r"<a\s[^<>]*?href", page, re.I)))}
    elif content == "text":
        text = page
    if text is not None:
        fields["text-length"] = str(len(text))
    about = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    out = [_derived("metadata", source, about, "application/warc-fields", source_digest, http)]
    if text is not None:
        out.append(_derived("conversion", source, text.encode(), "text/plain; charset=utf-8",
                            source_digest, http))
    return out


def derived_records(record: Column) -> Column:
    """Array of the records derived from each WARC record."""
    @F.arrow_udf(RECORD_TYPE)
    def build(records: pa.Array) -> pa.Array:
        return pa.array([derive(r.as_py()) for r in records], _ARROW_TYPE)

    return build(record)


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """One row for each derived record of the WARC records in column ``record``.

    ``record`` of the result holds the new record's bytes, ready to be appended
    to a WARC file.  Other input columns aren't kept; ``refers_to`` leads back.
    """
    return responses.select(F.inline(derived_records(F.col(record).cast("binary"))))
