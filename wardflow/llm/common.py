"""What the operators of this package share: table access, word rule, staging.

A *word* is a maximal run of characters other than space and the control
characters tab to carriage return. *Held-out* rows are never learned from.
"""

from __future__ import annotations

import ctypes
import posixpath
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import work_path

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder.rstrip("/"), f"{name}.parquet"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def is_held_out(key: Column) -> Column:
    """True for the third of the keys that models never see while learning."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def uniform(*parts: Column) -> Column:
    """A number in (0, 1] that depends only on ``parts``, so that reruns agree."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 1) / F.lit(float(2 ** 53))


def excerpt(text: Column, length: int, *key: Column) -> Column:
    """``length`` characters of ``text`` from a place that ``key`` decides; all of a shorter text."""
    places = F.greatest(F.length(text) - length, F.lit(0)) + 1
    return F.substring(text, F.ceil(uniform(*key, F.lit("excerpt")) * places).cast("int"), F.lit(length))


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers, of any lengths, in one compressed value."""
    head = np.array([len(arrays), *map(len, arrays)], np.int64)
    return zstandard.ZstdCompressor(level=1).compress(
        b"".join([head.tobytes(), *[a.astype(np.int64).tobytes() for a in arrays]]))


def unpacked(data: bytes) -> list[np.ndarray]:
    numbers = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.int64)
    lengths = numbers[1:1 + numbers[0]]
    return np.split(numbers[1 + len(lengths):], np.cumsum(lengths)[:-1])


def tidy(work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]):
    """A task's function that returns the memory it has freed to the system when it ends.

    Spark keeps its Python workers from task to task. What they hold on to
    would otherwise add up until an executor is out of memory.
    """
    @wraps(work)
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries need it
        if trim:
            trim(0)

    return run


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts lineage (a lost executor costs only its own tasks) and gives
    the optimiser the real size of the table, so it broadcasts the table only
    when that size is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A table of keys up to this many rows is sent to all tasks, a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000


def joined_by_key(docs: DataFrame, keys: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join whole documents with a staged table of keys, without moving the texts if the table is small."""
    return docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, how)
