"""Pack tokenized documents into as few fixed-length sequences as possible.

The method is a linear grouping scheme for bin packing. Large pieces are sorted
by length and cut into groups of equal cardinality, each rounded up to its
longest member. Over those few sizes, configurations (what one sequence holds)
are chosen by how well they fill it. Real pieces then take the places of their
group, and small ones go best-fit into what is left.

Only the histogram of lengths reaches the driver: at most one number per length
up to the capacity, however many documents there are. The plan it returns maps
ranges of equally long pieces to ranges of sequences, so every piece finds its
place on the executors by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcost.llm.store import stored
from fleetcost.llm.tokens import encoder, tokenizer_file
from fleetcost.sources.tables import table_path


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder packed into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")))


def pack_documents(
    documents: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Place each document's token ids, and ``end_id`` after them, in a sequence.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``, and with
    ``keep_ids`` the ids themselves. Only documents longer than ``capacity`` are
    cut. A NULL or empty text is a piece of one id. Repeated rows are packed as
    often as they occur; other columns are ignored.
    """
    path = tokenizer_file(tokenizer)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(path).encode, np.zeros(capacity + 1, np.int64)
        task, end = TaskContext.get().partitionId(), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows, ids_of = [], []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
                    if keep_ids:
                        ids_of.append(part)
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            same = frame.groupby("length")
            frame["task"], frame["nth"] = task, same.cumcount() + seen[frame["length"].to_numpy(np.int64)]
            sizes = same.size()
            seen[sizes.index.to_numpy(np.int64)] += sizes.to_numpy()
            columns = [pa.array(frame[f.name], f.type, from_pandas=True) for f in types]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids_of, pa.binary())] * keep_ids, names)

    types = [pa.field(n, {"int": pa.int32(), "bigint": pa.int64()}[t]) for n, t in map(str.split, schema.split(", "))]
    names = [f.name for f in types] + ["ids"] * keep_ids
    pieces = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    pieces = stored(pieces.mapInArrow(cut, schema + ", ids binary" * keep_ids), "pieces")
    return place(pieces, capacity)


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces numbered per ``length`` and ``task``."""
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        key = plan["length"] << 48 | plan["rank"]
        for batch in batches:
            rank = batch["nth"].to_numpy() + batch["before"].to_numpy()
            at = np.searchsorted(key, batch["length"].to_numpy() << 48 | rank, "right") - 1
            sequence = plan["sequence"][at] + rank - plan["rank"][at]
            columns = [batch[n] for n in kept] + [pa.array(sequence), pa.array(plan["offset"][at])]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    schema = ", ".join(f"{n} {t}" for n, t in pieces.select(kept).dtypes) + ", sequence_id bigint, offset bigint"
    return pieces.join(counts.drop("n"), ["length", "task"]).mapInArrow(find, schema)


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = 1024, small: float = 1 / 4) -> np.ndarray:
    """Where pieces of each length go.

    Each row sends the pieces of one ``length`` from ``rank`` on (to the next
    row of that length) to consecutive sequences from ``sequence`` on, at ``offset``.
    """
    lengths = sorted(histogram, reverse=True)
    runs = [[n, 0, histogram[n]] for n in lengths if n > small * capacity]  # length, first rank, count
    queues = _equal_groups(runs, groups)
    bounds, left = [q[0][0] for q in queues], [sum(r[2] for r in q) for q in queues]
    rows: list[tuple[int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges of sequences
    opened = 0
    for g in range(len(queues)):
        while left[g]:
            chosen = _fullest(bounds, left, g, capacity)
            times = min(left[k] // n for k, n in chosen.items())
            ranges = [(opened, times, 0)]
            opened += times
            for k, n in chosen.items():
                left[k] -= n * times
                for _ in range(n):
                    ranges = _substitute(ranges, queues[k], rows)
            for first, n, used in ranges:
                room.setdefault(capacity - used, []).append((first, n))
    free = np.zeros(capacity + 1, bool)
    free[list(room)] = True
    for length in lengths:
        if length > small * capacity:
            continue
        rank, count = 0, histogram[length]
        while count:
            fits = length + int(free[length:].argmax())
            if free[fits]:
                first, n = room[fits].pop()
                free[fits] = bool(room[fits])
            else:
                fits, first, n = capacity, opened, -(-count // (capacity // length))
                opened += n
            each = min(fits // length, count)
            times = min(n, count // each)
            for k in range(each):
                rows.append((length, rank, first, capacity - fits + k * length))
                rank += times
            count -= each * times
            for rest, at, many in ((fits - each * length, first, times), (fits, first + times, n - times)):
                if many:
                    room.setdefault(rest, []).append((at, many))
                    free[rest] = True
    plan = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {n: plan[:, k].copy() for k, n in enumerate(("length", "rank", "sequence", "offset"))}


def _equal_groups(runs: list[list[int]], groups: int) -> list[list[list[int]]]:
    """Cut runs of equal lengths, longest first, into groups of equal cardinality."""
    size, result, full = -(-sum(r[2] for r in runs) // groups), [], 0
    for length, rank, count in runs:
        while count:
            if not full:
                result.append([])
                full = size
            n = min(count, full)
            result[-1].append([length, rank, n])
            rank, count, full = rank + n, count - n, full - n
    return result


def _fullest(bounds: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """The configuration with group ``first`` in it that fills a sequence best.

    Reachable fills are the set bits of an integer, one integer per group.
    """
    space = capacity - bounds[first]
    mask, reach = (1 << (space + 1)) - 1, [1]
    for k in range(first, len(bounds)):
        now = reach[-1]
        for n in range(1, min(left[k] - (k == first), space // bounds[k]) + 1):
            now |= reach[-1] << (n * bounds[k])
        reach.append(now & mask)
    fill, chosen = reach[-1].bit_length() - 1, {first: 1}
    for k in range(len(bounds) - 1, first - 1, -1):
        while not reach[k - first] >> fill & 1:
            chosen[k] = chosen.get(k, 0) + 1
            fill -= bounds[k]
    return chosen


def _substitute(ranges: list[tuple[int, int, int]], queue: list[list[int]], rows: list) -> list[tuple[int, int, int]]:
    """Put one real piece of a group into each sequence of ``ranges``."""
    result = []
    for first, n, used in ranges:
        while n:
            length, rank, count = queue[0]
            many = min(n, count)
            rows.append((length, rank, first, used))
            result.append((first, many, used + length))
            queue[0] = [length, rank + many, count - many]
            if many == count:
                queue.pop(0)
            first, n = first + many, n - many
    return result
