"""Intermediate tables and lookup filters that the text operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.sources.workspace import job_dir

#: log2 of the bits of a membership filter: 16 MB, whatever the number of keys.
_BITS = 27
_BLOCK = 8 * 4096  # bits that bitmap_construct_agg puts in one binary


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared one and read it back.

    This cuts the lineage: later steps reread the files if an executor is lost.
    """
    path = job_dir(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, lengthened where the frame has a column called so, whatever its case."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap over 64-bit hashes, of fixed size, to thin out rows before a join.

    ``might_contain`` is true for every key in the frame and for a share of the
    others that grows with their number, so an exact comparison has to follow.
    """
    bit: Column = F.shiftrightunsigned(column, 64 - _BITS)
    placed = keys.select((bit / _BLOCK).cast("int").alias("block"), (bit % _BLOCK).alias("bit"))
    blocks = placed.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((1 << _BITS) // _BLOCK * 4096, np.uint8)
    for block, part in blocks.collect():
        bits[block * 4096 : (block + 1) * 4096] = np.frombuffer(part, np.uint8)
    return bits


def might_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.view(np.uint64) >> np.uint64(64 - _BITS)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
