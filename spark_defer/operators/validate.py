"""Payload validation: reasons per row, and the valid / quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_defer.functions.payload import with_payload


def validate(records: DataFrame, value: str = "value", on_error: str = "quarantine"):
    """Decode and check every payload.

    Returns the records with ``reason``, ``valid``, ``root_type``, ``canonical``,
    ``marked`` and ``fingerprint`` columns. ``on_error="fail"`` makes the job
    fail on the first rejected payload instead, as the service itself would.
    """
    checked = with_payload(records, value)
    if on_error == "fail":
        # in a filter, so that the check also runs when nothing reads the column
        failure = F.raise_error(F.concat(F.lit("rejected payload: "), F.col("reason"))).cast("boolean")
        checked = checked.filter(F.when(F.col("reason").isNotNull(), failure).otherwise(F.lit(True)))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return checked


def split_valid(checked: DataFrame):
    """(valid rows, rejected rows) of a validated frame."""
    return checked.filter(F.col("valid")), checked.filter(~F.col("valid"))
