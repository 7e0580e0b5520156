"""Decoding the 64-bit machine-check status register (IA32_MCi_STATUS).

The collectors write the register as ``0x`` followed by 16 hex digits.  Bits
are numbered from 0, the least significant.  The flag bits sit in the two
most significant hex digits, so they are read from a one-byte slice; the
16-bit code fields are read from their own four-digit slices.  No 64-bit
unsigned arithmetic is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WELL_FORMED_STATUS = r"^0[xX][0-9a-fA-F]{16}$"

# Flag bits of the status register: name -> bit number.
STATUS_FLAGS = {
    "val": 63,     # register holds a valid error
    "over": 62,    # overflow: an error was lost
    "uc": 61,      # uncorrected error
    "en": 60,      # error reporting enabled
    "miscv": 59,   # MISC register valid
    "addrv": 58,   # ADDR register valid
    "pcc": 57,     # processor context corrupt
}


def is_well_formed(status: Column) -> Column:
    return F.coalesce(status.rlike(WELL_FORMED_STATUS), F.lit(False))


def _hex_field(status: Column, first_digit: int, n_digits: int) -> Column:
    """Integer value of hex digits ``first_digit..`` (1 = most significant)."""
    return F.conv(F.substring(status, 2 + first_digit, n_digits), 16, 10).cast("int")


def top_byte(status: Column) -> Column:
    """Bits 63..56 as an int."""
    return _hex_field(status, 1, 2)


def status_bit(status: Column, bit: int) -> Column:
    """Whether ``bit`` (56..63) is set; null when the register is malformed."""
    if not 56 <= bit <= 63:
        raise ValueError("only bits 56-63 are decoded as flags")
    mask = 1 << (bit - 56)
    return F.when(is_well_formed(status), (top_byte(status).bitwiseAND(F.lit(mask))) != 0)


def mca_error_code(status: Column) -> Column:
    """Bits 0-15: the architectural MCA error code."""
    return F.when(is_well_formed(status), _hex_field(status, 13, 4))


def model_code(status: Column) -> Column:
    """Bits 16-31: the model-specific error code."""
    return F.when(is_well_formed(status), _hex_field(status, 9, 4))
