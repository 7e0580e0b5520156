"""Exact de-duplication of whole texts by Grace hashing.

Records are partitioned by a hash of their text into spilled buckets, and each
bucket is folded through an open-addressing table that compares complete texts.
A table holds a bounded number of bytes: texts that no longer fit are spilled
again, to be partitioned by another hash, until every bucket has fitted.  The
same table first folds the copies that one input partition holds, so even a text
that makes up a third of all rows reaches its bucket once per input partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.texts import store, whole_text

TABLE_BYTES = 96 << 20


class TextTable:
    """Open addressing with linear probing from complete text to the id that brought it first."""

    def __init__(self, room: int) -> None:
        self.slots = [-1] * 4096
        self.entries: list[tuple[int, bytes, int]] = []
        self.room = room

    def lead(self, key: int, text: bytes, record: int) -> int | None:
        """The id that stands for ``text``, or None if it is new and there is no room."""
        mask = len(self.slots) - 1
        i = key & mask
        while (at := self.slots[i]) >= 0:
            entry = self.entries[at]
            if entry[0] == key and entry[1] == text:
                return entry[2]
            i = (i + 1) & mask
        if len(text) > self.room and self.entries:
            return None
        self.room -= len(text) + 100
        self.slots[i] = len(self.entries)
        self.entries.append((key, text, record))
        if 2 * len(self.entries) > len(self.slots):
            self._grow()
        return record

    def _grow(self) -> None:
        mask = 2 * len(self.slots) - 1
        self.slots = [-1] * (mask + 1)
        for at, (key, _, _) in enumerate(self.entries):
            i = key & mask
            while self.slots[i] >= 0:
                i = (i + 1) & mask
            self.slots[i] = at


FOLDED = "record long, lead long, digest binary, content binary"


def _fold(keep_leads: bool, room: int):
    """Give each record the id of an equal one in the same partition.

    ``content`` goes on with records that still have to meet others: every lead
    if ``keep_leads``, else only those that found no room.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TextTable(room)
        for batch in batches:
            records, digests = batch["record"].to_pylist(), batch["digest"].to_pylist()
            contents = batch["content"]
            leads, onward = [], []
            for i, (record, digest) in enumerate(zip(records, digests)):
                text = contents[i].as_py()
                lead = table.lead(int.from_bytes(digest[:8]), text, record)
                leads.append(record if lead is None else lead)
                going = lead is None or keep_leads and lead == record
                onward.append(text if going else None)
            yield pa.record_batch([batch["record"], pa.array(leads, pa.int64()), batch["digest"],
                                   pa.array(onward, pa.binary())],
                                  names=["record", "lead", "digest", "content"])
    return fold


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For every document the group of documents with the same text.

    Returns one row per input row: the id, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  Null texts equal the
    empty text.  Ids must be unique; a repeated row counts as one more copy.
    Rows without an id are left out, as nothing could refer to them.
    """
    whole = whole_text(text)
    rows = (docs.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("record"),
                    F.unhex(F.sha2(whole, 256)).alias("digest"),
                    whole.cast("binary").alias("content")))
    local = store(rows.mapInArrow(_fold(True, table_bytes), FOLDED), "copies-local")
    pending = local.where("content is not null").select("record", "digest", "content")
    links, level = None, 0
    while True:
        bucket = F.xxhash64(F.lit(level), "digest")
        folded = store(pending.repartition(bucket)
                       .mapInArrow(_fold(False, table_bytes), FOLDED), "copies-buckets")
        settled = folded.where("content is null").select(F.col("record").alias("lead"),
                                                         F.col("lead").alias("root"))
        links = settled if links is None else links.unionByName(settled)
        pending = folded.where("content is not null").select("record", "digest", "content")
        if pending.isEmpty():
            break
        level += 1
    members = local.select("record", "lead", "digest")
    leads = members.groupBy("lead").agg(F.max("record").alias("largest"), F.count("*").alias("n"))
    rooted = leads.join(links.distinct(), "lead")
    groups = rooted.groupBy("root").agg(F.max("largest").alias("keep_id"),
                                        F.sum("n").alias("group_size"))
    by_lead = rooted.select("lead", "root").join(groups, "root").drop("root")
    return (members.join(by_lead, "lead")
            .select(F.col("record").alias(id_column), "keep_id", "group_size",
                    (F.col("record") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
