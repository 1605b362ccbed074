"""Shared helpers: reading corpus tables and staging results between jobs."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.session import work_dir

BLANKS = " \t\n\x0b\f\r"  # ASCII white space

def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks, and expensive work is done once.
    """
    path = work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_among(df: DataFrame, column: str, keys: DataFrame, bits: int = 24) -> DataFrame:
    """All rows of ``df`` whose ``column`` is among the same column of ``keys``, and few others.

    Tasks get a bit map of the hashed keys, of at most 2**bits bits, so most rows
    drop out before an exact join would have to send them.  Far more keys than
    bits let more rows pass, never fewer.
    """
    place = F.pmod(F.xxhash64(column), F.lit(2**bits))
    word, bit = F.shiftright(place, 6), F.expr("shiftleft(1L, cast(_place % 64 as int))")
    held = keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    read = df.select("*", word.alias("_word"), place.alias("_place")).join(F.broadcast(held), "_word")
    return read.where(F.col("_bits").bitwiseAND(bit) != 0).select(*df.columns)


def text_chunks(texts: list[str | None], chars: int = 250_000) -> Iterator[tuple[int, list[str]]]:
    """Whole texts (nulls as empty ones) in runs of about ``chars`` characters, with the place of the first."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size > chars:
            yield first, held
            first, size, held = i + 1, 0, []
    if held:
        yield first, held


_kept: dict[str, object] = {}  # what the running job keeps in this Python worker from task to task


def kept(name: str, make: Callable[[], object]) -> object:
    """An object made once for all tasks of a job in a Python worker; the next job's first task drops it."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], keeps: str | None = None) -> Callable:
    """``run`` for mapInArrow, in a worker that holds no more than the job needs.

    Spark reuses Python workers, so what one job leaves there burdens the next.
    Objects kept under other names than ``keeps`` go before a task, and unused
    memory goes back to the system after it.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in _kept.keys() - {keeps}:
            del _kept[name]
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not every C library has it
            trim(0)

    return task


def crc_mod(id_column: str, n: int):
    """crc32 of the id written as text, modulo ``n``: the fold of a row."""
    return F.crc32(F.col(id_column).cast("string")) % n
