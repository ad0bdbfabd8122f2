"""Payload columns: strict decode, shape check, marking and content fingerprint.

One Arrow-batched pass of :mod:`jsoncanon` decodes each payload once and returns the texts that the caller asks for, and no
others: writing them and moving them between Python and Spark costs more than reading the payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_defer.functions import jsoncanon

#: Texts that can be had of a payload.
TEXTS = ("canonical", "fingerprint", "marked")

PATHS_TYPE = T.ArrayType(
    T.StructType([T.StructField("path", T.StringType()), T.StructField("json_type", T.StringType())])
)

REASONS = (
    jsoncanon.REASON_NULL,
    jsoncanon.REASON_MALFORMED,
    jsoncanon.REASON_ROOT,
    jsoncanon.REASON_INPUTS,
)

# Decoded text leaves a Python worker in pieces of about so many characters: a short number may have a long plain text, so
# a batch of payloads can grow far beyond what was read.
PIECE_CHARS = 16_000_000


def decoded(value: Column | str, texts: tuple[str, ...] = TEXTS) -> Column:
    """Struct of reason, root_type and the wanted texts for a payload column.

    ``canonical`` is set for every parsed payload, ``fingerprint`` (the lower-case hex SHA-256 of the canonical text's UTF-8
    bytes) and ``marked`` for valid ones.
    """
    columns = ["reason", "root_type", *texts]

    def texts_of(reason, kind, obj, fraction) -> list:
        canonical = marked = digest = None
        if kind is not None and ("canonical" in texts or "fingerprint" in texts and reason is None):
            canonical = jsoncanon.dump(obj, fraction)
        if reason is None:
            digest = hashlib.sha256(canonical.encode()).hexdigest() if "fingerprint" in texts else None
            marked = jsoncanon.dump(jsoncanon.mark(obj), fraction) if "marked" in texts else None
        found = {"canonical": canonical, "fingerprint": digest, "marked": marked}
        return [found[name] for name in texts]

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = jsoncanon.make_decoder()
        for values in batches:
            piece, chars = [], 0
            for value in values:
                checked = jsoncanon.check(value, parser)
                row = texts_of(*checked)
                piece.append([*checked[:2], *row])
                chars += sum(len(text) for text in row if text)
                if chars > PIECE_CHARS:
                    yield pd.DataFrame(piece, columns=columns, dtype=object)
                    piece, chars = [], 0
            yield pd.DataFrame(piece, columns=columns, dtype=object)

    # Marked nondeterministic so that the optimizer evaluates it once per row: a filter on its result is then never pushed
    # below it as a second evaluation.
    udf = F.pandas_udf(decode, ", ".join(f"{name} string" for name in columns)).asNondeterministic()
    return udf(F.col(value) if isinstance(value, str) else value)


@F.pandas_udf(PATHS_TYPE)
def _paths_udf(values: pd.Series) -> pd.Series:
    dec = jsoncanon.make_decoder()
    res = []
    for v in values:
        found = jsoncanon.paths(v, dec) if v is not None else None
        res.append(None if found is None else [{"path": p, "json_type": t} for p, t in found])
    return pd.Series(res)


_paths_once = _paths_udf.asNondeterministic()  # evaluated once per row, as the decoding is


def json_paths(value: Column | str) -> Column:
    """Distinct (path, json_type) pairs held by a payload, for profiling."""
    return _paths_once(F.col(value) if isinstance(value, str) else value)


def with_payload(df, value: str = "value", texts: tuple[str, ...] = TEXTS):
    """Add reason, valid, root_type and the wanted texts; ``fingerprint`` and ``marked`` are null for rejected payloads."""
    d = df.withColumn("_payload", decoded(value, texts))
    names = ["reason", "root_type", *texts]
    return d.withColumns({name: F.col(f"_payload.{name}") for name in names}).withColumn(
        "valid", F.col("reason").isNull()).drop("_payload")


def typed_members(value: Column | str, members: list[tuple[str, str, str]]) -> Column:
    """Struct of members of a valid payload, each (path such as ``inputs.id``, name, ``bigint`` or ``string``).

    A bigint takes a number with an integer value of 64 bits, a string a string as it reads after unescaping; anything else
    gives null. ``valid`` tells whether the payload passes validation.
    """
    wanted = [(tuple(path.split(".")), {"bigint": int, "string": str}[kind]) for path, _, kind in members]
    names = [name for _, name, _ in members]

    def read(values: pd.Series) -> pd.DataFrame:
        dec = jsoncanon.make_decoder()
        rows = []
        for text in values:
            reason, _, obj, _ = jsoncanon.check(text, dec)
            rows.append([reason is None, *(jsoncanon.member(obj, *m) for m in wanted)])
        # object columns, so that integers stay integers beside nulls
        return pd.DataFrame(rows, columns=["valid", *names], dtype=object)

    schema = ", ".join(["valid boolean", *(f"{name} {kind}" for _, name, kind in members)])
    return F.pandas_udf(read, schema).asNondeterministic()(F.col(value) if isinstance(value, str) else value)
