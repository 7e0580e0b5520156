"""BMC system event log bodies.

Each body is a JSON object.  Its ``ts`` is either a UTC string in one of two
layouts or a number of seconds since the epoch, so it is parsed as a VARIANT
and its JSON type decides how it is read.  A key named ``time`` is not a
substitute for ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a body.  _corrupt receives bodies that are not JSON.
SEL_BODY_SCHEMA = T.StructType([
    T.StructField("ts", T.VariantType()),
    T.StructField("type", T.StringType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("asserted", T.BooleanType()),
    T.StructField("_corrupt", T.StringType()),
])

ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
SPACE_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_body(body: Column) -> Column:
    return F.from_json(body, SEL_BODY_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt",
                                               "mode": "PERMISSIVE"})


def body_is_object(body: Column) -> Column:
    """True when the whole body is a JSON object."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(body)).startswith("OBJECT"),
                      F.lit(False))


def ts_of(ts_variant: Column) -> Column:
    """UTC event time from the ``ts`` variant, or null when unreadable."""
    kind = F.schema_of_variant(ts_variant)
    text = F.try_variant_get(ts_variant, "$", "string")
    seconds = F.try_variant_get(ts_variant, "$", "decimal(38,6)")
    is_number = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$")
    return (F.when(kind == "STRING",
                   F.when(text.rlike(ISO_UTC),
                          F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
                   .when(text.rlike(SPACE_UTC),
                         F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))))
            .when(is_number, F.timestamp_micros((seconds * 1_000_000).cast("long"))))
