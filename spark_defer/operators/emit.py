"""The two emissions of every valid record.

* immediate ('first'): the marked payload under the record's own key and
  timestamp, with its headers;
* delayed ('delayed'): the same marked payload under the content fingerprint,
  stamped with the release time, without headers.

The batch forms need no shuffle: both rows of a pair come out of one
projection of the input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_defer.functions.timing import DEFAULT_DELAY_MS, release_ms
from spark_defer.sources.records import HEADERS_TYPE

FIRST = "first"
DELAYED = "delayed"


def emit_now(valid: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Immediate emission: key, marked value, ts_ms and headers unchanged."""
    return valid.select(*keep, "key", F.col("marked").alias("value"), "ts_ms", "headers")


def emit_delayed(valid: DataFrame, delay_ms=DEFAULT_DELAY_MS, keep=("partition", "offset")) -> DataFrame:
    """Delayed emission: fingerprint key, marked value, ts_ms = release time."""
    return valid.select(
        *keep,
        F.col("fingerprint").alias("key"),
        F.col("marked").alias("value"),
        release_ms(delay_ms=delay_ms).alias("ts_ms"),
    )


def emit_twice(valid: DataFrame, delay_ms=DEFAULT_DELAY_MS, mark: str = "both",
               keep=("partition", "offset"), headers: bool = True) -> DataFrame:
    """Both emissions of every valid record, two rows per input, in one projection.

    ``mark="both"`` gives both copies the marked payload; ``mark="delayed"``
    leaves the immediate copy as received (canonical text, unmarked).
    """
    if mark not in ("both", "delayed"):
        raise ValueError("mark must be 'both' or 'delayed'")
    first_value = F.col("marked") if mark == "both" else F.col("canonical")
    fields_first = [F.lit(FIRST).alias("emission"), F.col("key").alias("key"),
                    first_value.alias("value"), F.col("ts_ms").alias("ts_ms")]
    fields_delayed = [F.lit(DELAYED).alias("emission"), F.col("fingerprint").alias("key"),
                      F.col("marked").alias("value"), release_ms(delay_ms=delay_ms).alias("ts_ms")]
    if headers:
        fields_first.append(F.col("headers").alias("headers"))
        fields_delayed.append(F.lit(None).cast(HEADERS_TYPE).alias("headers"))
    pair = F.array(F.struct(*fields_first), F.struct(*fields_delayed))
    return valid.select(*keep, F.inline(pair))
