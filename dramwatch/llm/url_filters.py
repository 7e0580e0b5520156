"""URL filters: allow and block rules looked up in a cascade of Bloom filters.

A rule is a host with a path prefix and fits the host and all its subdomains.  A
URL is judged by looking up every key that a fitting rule could have: each end of
its host with each start of its path.  The keys of the corpus are known, so the
filters can be made exact for them.  The first filter holds the listed keys; the
second holds the corpus keys that the first takes for listed by mistake; the third
those listed keys that the second takes for mistakes; and so on until none is left.
Pages then need no join with the rules, only the filters: a few bytes for each rule,
however large the corpus is.  Long lists are cut into parts with a cascade each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dramwatch.llm.texts import mix, store, whole_text

PART_RULES = 500_000         # rules in one cascade, which takes a few megabytes
BLOCK, ALLOW = "block", "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Filter:
    """A Bloom filter over 128-bit keys; ``level`` makes the filters of a cascade independent."""

    def __init__(self, level: int, size: int, share: float) -> None:
        self.salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        self.hashes = max(1, round(-math.log2(share)))
        self.bits = np.uint64(max(64, math.ceil(size * self.hashes / math.log(2))))
        self.words = np.zeros(int(self.bits) // 8 + 1, np.uint8)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The bits of each key, one row for each hash."""
        start, step = mix(keys[:, 0] + self.salt), mix(keys[:, 1] ^ self.salt)
        return (start + np.arange(self.hashes, dtype=np.uint64)[:, None] * (step | np.uint64(1))) % self.bits

    def add(self, keys: np.ndarray) -> None:
        at = self.places(keys).ravel()
        np.bitwise_or.at(self.words, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys)
        return (self.words[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def key_hashes(keys: list[str]) -> np.ndarray:
    """Two 64-bit numbers for each key."""
    return np.frombuffer(b"".join(xxh3_128_digest(k.encode()) for k in keys), np.uint64).reshape(-1, 2)


def is_listed(cascade: list[Filter], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first filter without it decides."""
    listed = np.zeros(len(keys), bool)
    open_ = np.arange(len(keys))
    for level, own in enumerate(cascade):
        has = own.has(keys[open_])
        listed[open_[~has]] = level % 2 == 1
        open_ = open_[has]
    listed[open_] = len(cascade) % 2 == 1
    return listed


def build_cascade(listed: set[str], mistaken: set[str], first: Filter) -> list[Filter]:
    """The cascade after ``first``, which holds all listed keys and takes ``mistaken`` for listed."""
    cascade, inside, outside = [first], listed, mistaken
    while outside:
        own = Filter(len(cascade), len(outside), 0.5)
        own.add(key_hashes(list(outside)))
        left = list(inside)
        has = own.has(key_hashes(left)) if left else []
        inside, outside = outside, {k for k, x in zip(left, has) if x}
        cascade.append(own)
    return cascade


Shapes = list[tuple[int, int]]


def possible_rules(host: str, path: str, shapes: Shapes) -> list[tuple[int, int, str]]:
    """Total length, host length and text of every rule of the given shapes that fits a URL.

    A shape is the number of names in a rule's host and the length of its path.
    """
    names = host.split(".")
    return [(len(end) + size, len(end), end + path[:size])
            for count, size in shapes if count <= len(names) and size <= len(path)
            for end in (".".join(names[len(names) - count:]),)]


def _keys(batch: pa.RecordBatch, shapes: Shapes) -> Iterator[tuple[int, tuple[int, int, str, str]]]:
    """For each row its possible keys, with what orders them: longer first, block before allow."""
    for row, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
        for total, own, rule in possible_rules(host, path, shapes):
            for verdict in (ALLOW, BLOCK):
                yield row, (total, own, verdict, rule)


def _taken_for_listed(pages: DataFrame, shapes: Shapes, first: Filter) -> set[str]:
    """Keys of the corpus that the first filter has: the listed ones and about as many others."""
    shared = pages.sparkSession.sparkContext.broadcast(first)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list({f"{x[2]} {x[3]}" for _, x in _keys(batch, shapes)})
            if keys:
                has = shared.value.has(key_hashes(keys))
                yield pa.record_batch([pa.array([k for k, x in zip(keys, has) if x], pa.string())], names=["key"])

    return {r.key for r in pages.select("host", "path").mapInArrow(passing, "key string").distinct().toLocalIterator()}


FOUND = "struct<total:int,host_length:int,verdict:string,rule:string>"


def _longest_rule(pages: DataFrame, shapes: Shapes, cascade: list[Filter]) -> Column:
    shared = pages.sparkSession.sparkContext.broadcast(cascade)

    @F.arrow_udf(FOUND)
    def longest(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best: list[tuple | None] = [None] * len(hosts)
        own = list(_keys(pa.record_batch([hosts, paths], names=["host", "path"]), shapes))
        if own:
            listed = is_listed(shared.value, key_hashes([f"{x[2]} {x[3]}" for _, x in own]))
            for (row, x), is_rule in zip(own, listed):
                if is_rule and (best[row] is None or x > best[row]):
                    best[row] = x
        names = ("total", "host_length", "verdict", "rule")
        return pa.array([b and dict(zip(names, b)) for b in best], pa.struct(
            [("total", pa.int32()), ("host_length", pa.int32()), ("verdict", pa.string()), ("rule", pa.string())]))

    return longest(F.col("host"), F.col("path"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW,
               part_rules: int = PART_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has the columns host, path and verdict (allow or block).  A rule fits
    if the URL's host is the rule's or ends with a dot and the rule's, and its path
    starts with the rule's.  The longest fitting rule decides; of equally long ones
    that with the longer host, and block before allow.  Without one ``rule`` is null
    and the verdict is ``otherwise``.  Hosts are compared in lower case.  A null URL or
    one without "://" has an empty host and path.  Columns of these names are replaced.
    """
    whole = whole_text(url)
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    out = (pages.withColumns({"host": F.translate(F.regexp_extract(whole, parts, 1), UPPER, LOWER),
                              "path": F.regexp_extract(whole, parts, 2)})
           .withColumn("_found", F.lit(None).cast(FOUND)))
    # Other rules could not fit any URL.
    own = (rules.select(F.translate(whole_text("host"), UPPER, LOWER).alias("host"), whole_text("path").alias("path"),
                        "verdict")
           .where(~F.col("host").rlike("[/?#]") & F.col("path").rlike(r"(?s)^(/[^?#]*)?\z")
                  & F.col("verdict").isin(ALLOW, BLOCK)).distinct())
    count, rows = own.count(), pages.count()
    passes = -(-count // part_rules)
    for i in range(passes):
        part = own if passes == 1 else own.where(F.pmod(F.xxhash64("host", "path", "verdict"), F.lit(passes)) == i)
        listed, shapes = set(), set()
        for r in part.toLocalIterator():
            listed.add(f"{r.verdict} {r.host}{r.path}")
            shapes.add((r.host.count(".") + 1, len(r.path)))
        if not listed:
            continue
        shapes = sorted(shapes)
        # So few mistakes that the rest of the cascade is about as large as the list.
        first = Filter(0, len(listed), min(0.5, len(listed) / (1 + 2 * rows * len(shapes)) / math.sqrt(2)))
        first.add(key_hashes(list(listed)))
        cascade = build_cascade(listed, _taken_for_listed(out, shapes, first) - listed, first)
        out = out.withColumn("_found", F.greatest("_found", _longest_rule(out, shapes, cascade)))
        if i < passes - 1:
            out = store(out, "judged-urls")
    return (out.withColumns({"rule": F.col("_found.rule"),
                             "verdict": F.coalesce("_found.verdict", F.lit(otherwise))}).drop("_found"))
