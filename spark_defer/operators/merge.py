"""Tables that jobs keep up below one folder: merged by key, or replaced as a whole.

A merged table is the log of its merges, each a folder ``v=000001`` and so on. A merge appends the rows that are new or
better than those present, and rewrites nothing; a repeated merge of the same batch finds nothing to append. Readers take
the best row of each key (:func:`merged`).

A replaced table shows one version to everyone who reads its folder. Earlier versions stay beside it in hidden folders,
until somebody clears them away.

Either way a version appears only when it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.session import work_dir
from spark_defer.sources.sinks import COMPRESSION, write_table

#: So many keys at most are sent to every task.
FEW_KEYS = 1_000_000
#: Bits that tell which keys a batch may hold.
BITS = 2**26


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def versions(spark: SparkSession, path: str, unfinished: bool = False) -> list[int]:
    """Committed version numbers of a table folder, ascending; on request also those whose write never finished."""
    fs, p = _fs(spark, path)
    found = [name for name in _names(spark, path) if name.startswith("v=")]
    return sorted(int(name[2:]) for name in found if unfinished or fs.exists(p.suffix(f"/{name}/_SUCCESS")))


def commit(df: DataFrame, spark: SparkSession, path: str) -> int:
    """Write ``df`` as the next version of the table; returns its number."""
    nxt = max(versions(spark, path, unfinished=True), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{path}/v={nxt:06d}", compression=COMPRESSION)
    return nxt


def log(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of all merges."""
    parts = [f"{path}/v={version:06d}" for version in versions(spark, path)]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def _matching(rows: DataFrame, found: DataFrame, keys: Sequence[str], how: str, few: bool) -> DataFrame:
    """A semi or anti join by keys, in which nulls are equal. ``few`` keys go to every task, so that ``rows`` stay in place."""
    found = found.select(*[F.col(k).alias(f"_found_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_found_{k}")) for k in keys])
    return rows.join(F.broadcast(found) if few else found, same, how)


def _possible(rows: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Those of ``rows`` whose key may be in ``batch``: all that are, and few others.

    Every key of the batch sets one of ``BITS`` bits. They are sent to the tasks in words of 64.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(BITS)).alias("_bit")
    words = batch.select(bit).groupBy(F.expr("_bit div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("_bits"))
    near = rows.select("*", bit).join(F.broadcast(words), F.expr("_bit div 64 = _word"))
    return near.where("getbit(_bits, cast(_bit % 64 as int)) = 1").select(*rows.columns)


def _best(rows: DataFrame, keys: Sequence[str], prefer: Sequence[str], present: DataFrame | None = None) -> DataFrame | None:
    """One row per key, with the least ``prefer`` values, if these are less than in ``present``; None if no row is left.

    The keys are compared without the other columns. Most keys have one row, which then stays in its place; only the rows of
    repeated keys are brought together. ``rows`` is read several times, so it should be a written table.
    """
    spark = rows.sparkSession
    found = rows.groupBy(*keys).agg(F.min(F.struct(*prefer)).alias("_least"), F.count(F.lit(1)).alias("_rows"))
    better = F.lit(True)
    if present is not None:
        there = _possible(present, rows, keys).groupBy(*[F.col(k).alias(f"_there_{k}") for k in keys]).agg(
            F.min(F.struct(*prefer)).alias("_present"))
        found = found.join(there, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_there_{k}")) for k in keys]), "left")
        better = F.col("_present").isNull() | (F.col("_least") < F.col("_present"))
    others = found.select(*keys, "_rows", better.alias("_better")).where("_rows > 1 OR NOT _better")
    place = f"{work_dir(spark, 'merge-keys')}/others"
    write_table(others, place)
    others = spark.read.schema(others.schema).parquet(place)
    repeated = others.where("_better")
    n, n_repeated, n_rows = others.agg(F.count(F.lit(1)), F.count_if("_better"), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    parts = []
    if rows.count() > n_rows:
        parts.append(_matching(rows, others, keys, "left_anti", n <= FEW_KEYS) if n else rows)
    if n_repeated:
        rest = [c for c in rows.columns if c not in keys and c not in prefer]
        least = F.min(F.struct(*prefer, *rest)).alias("_best")
        together = _matching(rows, repeated, keys, "left_semi", n_repeated <= FEW_KEYS).groupBy(*keys).agg(least)
        parts.append(together.select(*keys, "_best.*").select(*rows.columns))
    return reduce(DataFrame.unionByName, parts) if parts else None


def merged(spark: SparkSession, path: str, schema, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """The table as merges have left it: the best row of each key."""
    rows = log(spark, path, schema)
    found = _best(rows, keys, prefer)
    return rows if found is None else found


def merge_into(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> None:
    """Upsert ``batch`` by ``keys``: a row goes in if its key is new or its ``prefer`` values are less than those present.

    Of the table, only keys and ``prefer`` values are read, and few but those of the batch are moved between tasks.
    """
    present = log(spark, path, batch.schema).select(*keys, *prefer) if versions(spark, path) else None
    rows = _best(batch, keys, prefer, present)
    if rows is not None:
        commit(rows, spark, path)


def replace(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Make ``df`` the whole content of the folder ``path``; returns it as read back.

    What was there moves to a hidden folder beside it. The new folder is complete before it takes the name. In the moment
    between the two there is no table; a job that ends just there has its rerun publish it.
    """
    fs, place = _fs(spark, path)
    hidden = [name for name in _names(spark, path.rpartition("/")[0]) if name.startswith(f".{place.getName()}-")]
    number = 1 + max((int(name.rpartition("-")[2]) for name in hidden), default=0)
    aside, coming = (place.getParent().suffix(f"/.{place.getName()}-{n:06d}") for n in (number, number + 1))
    df.write.mode("errorifexists").parquet(coming.toString())
    if fs.exists(place):
        fs.rename(place, aside)
    fs.rename(coming, place)
    return spark.read.schema(df.schema).parquet(path)
