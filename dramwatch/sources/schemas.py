"""Declared schemas of the raw tables.

Reading with a declared schema keeps jobs from depending on inference and
fails fast when a collector changes its layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS, _B = T.TimestampType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERVERS = _schema(
    ("server_id", _L), ("serial_number", _S), ("hostname", _S), ("manufacturer", _S),
    ("dimm_vendor", _S), ("platform", _S), ("site", _S), ("rack", _S),
    ("dimm_count", _I), ("dimm_size_gb", _I), ("online_at", _TS), ("retired_at", _TS),
    ("roles", T.ArrayType(_S)))

ERROR_CODES = _schema(
    ("code", _S), ("unit", _S), ("severity", _S), ("mca_bank", _I), ("description", _S))

CE_ADDRESSES = _schema(
    ("serial_number", _S), ("dimm_slot", _I), ("rank_id", _I), ("bank_id", _I),
    ("row_addr", _I), ("col_addr", _I), ("device_id", _I), ("error_count", _I),
    ("collect_time", _TS), ("ingested_at", _TS))

MCE_RECORDS = _schema(
    ("record_id", _L), ("serial_number", _S), ("collect_time", _TS), ("error_code", _S),
    ("mca_bank", _I), ("status_raw", _S), ("socket_id", _I), ("core_id", _I),
    ("transaction_type", _I), ("ingested_at", _TS))

KERNEL_LINES = _schema(
    ("line_id", _L), ("hostname", _S), ("serial_number", _S), ("logged_at", _TS),
    ("facility", _S), ("priority", _I), ("message", _S), ("ingested_at", _TS))

SEL_RECORDS = _schema(
    ("record_id", _L), ("server_id", _L), ("received_at", _TS), ("body", _S))

SENSOR_READINGS = _schema(
    ("server_id", _L), ("sensor", _S), ("read_at", _TS), ("value", _D))

REPAIR_TICKETS = _schema(
    ("ticket_id", _L), ("server_id", _L), ("serial_number", _S), ("category", _S),
    ("failure_type", _I), ("dimm_slot", _I), ("failure_time", _TS), ("reported_at", _TS),
    ("status", _S), ("note", _S))

RAW_SCHEMAS = {
    "servers": SERVERS,
    "error_codes": ERROR_CODES,
    "ce_addresses": CE_ADDRESSES,
    "mce_records": MCE_RECORDS,
    "kernel_lines": KERNEL_LINES,
    "sel_records": SEL_RECORDS,
    "sensor_readings": SENSOR_READINGS,
    "repair_tickets": REPAIR_TICKETS,
}

# Columns that identify a corrected-error record (everything but arrival time).
CE_RECORD_COLUMNS = ["serial_number", "dimm_slot", "rank_id", "bank_id", "row_addr",
                     "col_addr", "device_id", "error_count", "collect_time"]
