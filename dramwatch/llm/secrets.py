"""Secrets in whole texts, also inside encoded layers.

Fixed patterns find assigned credentials, access keys and long hexadecimal
strings.  A worklist then unwraps what is encoded -- percent-escapes, Unicode
escapes, base64, and compressed data inside it -- and scans each layer in turn
until nothing new unfolds.  Layers already seen at the same place are skipped,
so cycles end.  What a layer holds is reported at the place in the original
text that it was decoded from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dramwatch.llm.spans import SPAN_TYPE

KINDS = ("assign", "access", "hex")
# Compressed data that unfolds to more than this is read in pieces that overlap.
MAX_LAYER_BYTES = 64 << 20
PIECE_BYTES, OVERLAP_BYTES = 8 << 20, 1 << 16

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")


def pattern_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the fixed patterns in one layer."""
    if "=" in text or ":" in text:
        for m in _ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                yield "assign", *m.span()
    for m in _ACCESS.finditer(text):
        yield "access", *m.span()
    for m in _HEX.finditer(text):
        yield "hex", *m.span()


_ESCAPES = {
    "%": re.compile(r"(?:%[0-9A-Fa-f]{2})+"),
    "\\": re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})"),
}
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
PIECE = 1 << 10          # compressed bytes read at once: they may unfold a thousandfold

# Packed data in base64 begins like this: gzip, zlib, bzip2 and xz.
_PACKED = ("H4sI", "eAE", "eF4", "eJw", "eNo", "QlpoO", "/Td6W")


class Everywhere:
    """The same place for each of ``size`` characters."""

    def __init__(self, place: int, size: int) -> None:
        self.place, self.size = place, size

    def __getitem__(self, at: int | slice) -> int | list[int]:
        return self.place if isinstance(at, int) else [self.place] * len(range(*at.indices(self.size)))


# A layer: its text, and for each character where it starts and ends in the
# original text.  The original itself has no maps.
Places = list[int] | Everywhere | None
Layer = tuple[str, Places, Places]


def _original(layer: Layer, start: int, end: int) -> tuple[int, int]:
    _, starts, ends = layer
    return (start, end) if starts is None else (starts[start], max(ends[start:end]))


def _unescaped(layer: Layer, mark: str) -> Layer | None:
    """The layer with one sort of escapes replaced, or None if it has none that decode."""
    text = layer[0]
    parts: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    at = 0
    for m in _ESCAPES[mark].finditer(text):
        if mark == "%":
            raw = bytes.fromhex(m[0].replace("%", ""))
            new = raw.decode("utf-8", "replace")
            widths = [3 * len(c.encode()) if c != "�" else 3 for c in new]
        else:
            code = int(m[1] or m[2] or m[3], 16)
            if code > 0x10FFFF or 0xD800 <= code < 0xE000:
                continue
            new, widths = chr(code), [len(m[0])]
        _copy(layer, at, m.start(), parts, starts, ends)
        place = m.start()
        for width in widths:
            a, b = _original(layer, min(place, m.end() - 1), min(place + width, m.end()))
            starts.append(a)
            ends.append(b)
            place += width
        parts.append(new)
        at = m.end()
    if not at:
        return None
    _copy(layer, at, len(text), parts, starts, ends)
    return "".join(parts), starts, ends


def _copy(layer: Layer, a: int, b: int, parts: list[str], starts: list[int], ends: list[int]) -> None:
    parts.append(layer[0][a:b])
    starts += range(a, b) if layer[1] is None else layer[1][a:b]
    ends += range(a + 1, b + 1) if layer[2] is None else layer[2][a:b]


_OPENERS = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x", lambda: zlib.decompressobj()),
            (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor))


def _unfolding(data: bytes) -> Iterator[bytes]:
    """Decompressed parts of all members; none if ``data`` isn't compressed."""
    for magic, opener in _OPENERS:
        at, found = 0, False
        while data.startswith(magic, at):
            member = opener()
            try:
                while not member.eof and at < len(data):
                    part = member.decompress(data[at:at + PIECE])
                    at += PIECE
                    found |= bool(part)
                    yield part
            except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
                break
            found = True
            at = min(at, len(data)) - len(member.unused_data)
            while data.startswith(b"\0", at):   # padding between members
                at += 1
        if found:
            return


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What ``data`` holds once unfolded: in one piece, or in overlapping ones if it is very large."""
    out, large = bytearray(), False
    for part in _unfolding(data):
        out += part
        large |= len(out) > MAX_LAYER_BYTES
        if large and len(out) >= PIECE_BYTES:
            yield bytes(out)
            del out[:-OVERLAP_BYTES]
    if out:
        yield bytes(out)


def _contents(data: bytes) -> Iterator[bytes]:
    """``data`` itself, or what is left when all compression around it is undone."""
    work, seen = [data], set()
    while work:
        data = work.pop()
        digest = hashlib.sha256(data).digest()
        if digest in seen:
            continue
        seen.add(digest)
        opened = False
        for inner in _unpacked(data):
            opened = True
            if inner[:1] in (b"\x1f", b"x", b"B", b"\xfd"):
                work.append(inner)
            else:
                yield inner
        if not opened:
            yield data


def _base64_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of base64 runs: each line by itself, and lines that may be one wrapped block.

    A slash may belong to the block or end a path before it, so a line is also read
    from behind its slashes: once for each of the four ways to cut it into groups, and
    wherever packed data begins.  The lines of a block are equally long but for the
    first and the last.  A word on the line before or after it looks the same, so
    blocks are also given without their first and last line.
    """
    for m in _BASE64.finditer(text):
        start, end = m.span()
        yield [(start, end)]
        cuts, slash = {0}, text.find("/", start, end)
        while 0 <= slash < end - 16:
            cut = (slash + 1 - start) % 4
            if cut not in cuts or text.startswith(_PACKED, slash + 1):
                cuts.add(cut)
                yield [(slash + 1, end)]
            slash = text.find("/", slash + 1, end)
    for m in _WRAPPED.finditer(text):
        lines = [x.span() for x in _LINE.finditer(text, *m.span())]
        widths = [b - a for a, b in lines]
        i = 0
        while i < len(lines) - 1:
            j = i + 1
            while j + 1 < len(lines) and widths[j] == widths[i + 1] >= widths[j + 1]:
                j += 1
            for first, end in ((i, j + 1), (i, j), (i + 1, j + 1), (i + 1, j)):
                if end - first > 1:
                    yield lines[first:end]
            i = j


def _decoded_blocks(layer: Layer) -> Iterator[Layer]:
    """Layers inside base64 runs.

    Bytes that aren't UTF-8 are replaced, and null bytes left out: text in two-byte
    characters then reads like any other.
    """
    for lines in _base64_runs(layer[0]):
        body = "".join(layer[0][a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
        body = body[:len(body) - (len(body) % 4 == 1)]
        try:
            data = base64.b64decode(body + "=" * (-len(body) % 4))
        except binascii.Error:
            continue
        start, end = _original(layer, lines[0][0], lines[-1][1])
        for inner in _contents(data):
            text = inner.replace(b"\0", b"").decode("utf-8", "replace")
            if inner is data and len(text) == len(data) and text.isascii():
                places = [i for a, b in lines for i in range(a, b)]
                where = [_original(layer, places[i // 3 * 4], places[min(i // 3 * 4 + 3, len(body) - 1)] + 1)
                         for i in range(len(text))]
                yield text, [a for a, _ in where], [b for _, b in where]
            elif text:
                yield text, Everywhere(start, len(text)), Everywhere(end, len(text))


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans of a text, by start and then kind; those from inner layers are not by pattern."""
    found = {(*s, True) for s in pattern_matches(text)}
    known = {s[:3] for s in found}
    work: list[Layer] = [(text, None, None)]
    seen = {(text, 0, len(text))}
    while work:
        layer = work.pop()
        if layer[1] is not None:
            for kind, a, b in pattern_matches(layer[0]):
                span = (kind, *_original(layer, a, b))
                if span not in known:
                    known.add(span)
                    found.add((*span, False))
        inner = [x for mark in _ESCAPES if mark in layer[0] and (x := _unescaped(layer, mark))]
        for new in chain(inner, _decoded_blocks(layer)):
            key = (new[0], new[1][0], new[2][-1]) if new[0] else None
            if key and key not in seen:
                seen.add(key)
                work.append(new)
    order = {k: i for i, k in enumerate(KINDS)}
    return sorted(found, key=lambda s: (s[1], order[s[0]], s[2]))


def secret_spans(text: Column) -> Column:
    """Array of secret spans of each whole text; null and empty texts have none."""
    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "pattern")
        return pa.array([[dict(zip(names, s)) for s in find_spans(t.as_py() or "")] for t in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                            ("end", pa.int32()), ("pattern", pa.bool_())])))

    return find(text)
