"""Log templates: masking the variable parts of a message.

Masking runs in a fixed order: hex literals, then decimal runs, then white
space.  Everything else, case and non-ASCII text included, is kept, so two
lines share a template exactly when they differ only in numbers and spacing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dramwatch.functions.kernel import first_line

HEX_LITERAL = r"0[xX][0-9a-fA-F]+"
DECIMAL_RUN = r"[0-9]+"
WHITE_SPACE_RUN = r"\s+"


def mask_message(message: Column) -> Column:
    line = first_line(message)
    line = F.regexp_replace(line, HEX_LITERAL, "<hex>")
    line = F.regexp_replace(line, DECIMAL_RUN, "<num>")
    line = F.regexp_replace(line, WHITE_SPACE_RUN, " ")
    return F.btrim(line, F.lit(" "))
