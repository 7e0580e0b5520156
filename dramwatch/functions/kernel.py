"""Recognising memory events in kernel log lines.

Only the first line of a message is read (multi-line call traces follow it).
Memory lines take a few well-known shapes, e.g.::

    EDAC MC0: 2 CE memory read error on ... (channel:0 slot:1 ... rank:0 ... row:0x3e6b col:0x1c9)
    Memory failure: 0x1234: recovery action for dirty LRU page: Recovered
    mce: [Hardware Error]: Machine check events logged
    Kernel panic - not syncing: Fatal machine check on current CPU
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def first_line(message: Column) -> Column:
    """Text before the first newline."""
    return F.substring_index(message, "\n", 1)


def event_class(line: Column) -> Column:
    """Memory event class of a first line, or null for other lines."""
    edac = line.startswith("EDAC MC")
    return (F.when(edac & line.contains(" CE "), F.lit("edac_ce"))
            .when(edac & line.contains(" UE "), F.lit("edac_ue"))
            .when(line.startswith("Memory failure:"), F.lit("memory_failure"))
            .when(line.contains("Machine check events logged"), F.lit("mce_logged"))
            .when(line.startswith("Kernel panic") & F.lower(line).contains("machine check"),
                  F.lit("mce_panic")))


def _extract(line: Column, pattern: str) -> Column:
    found = F.regexp_extract(line, pattern, 1)
    return F.when(found != "", found)


def decimal_field(line: Column, pattern: str) -> Column:
    return _extract(line, pattern).try_cast("int")


def hex_field(line: Column, pattern: str) -> Column:
    return F.conv(_extract(line, pattern), 16, 10).try_cast("int")


def edac_fields(line: Column) -> dict[str, Column]:
    """Count and address fields of an EDAC line; missing fields are null."""
    return {
        "error_count": decimal_field(line, r"^EDAC MC[0-9]+: ([0-9]+)"),
        "channel": decimal_field(line, r"channel:([0-9]+)"),
        "slot": decimal_field(line, r"slot:([0-9]+)"),
        "rank_id": decimal_field(line, r"rank:([0-9]+)"),
        "row_addr": hex_field(line, r"row:0x([0-9a-fA-F]+)"),
        "col_addr": hex_field(line, r"col:0x([0-9a-fA-F]+)"),
    }


def recovery_result(line: Column) -> Column:
    """For 'Memory failure' lines, the text after the last ': '."""
    return F.substring_index(line, ": ", -1)
