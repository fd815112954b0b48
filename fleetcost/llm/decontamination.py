"""Find and remove benchmark text in training documents.

A window is ``size`` consecutive words of a benchmark item (a shorter item is one
window). Hashes of all windows are broadcast; every document's word windows are
looked up in them, and each hit is compared word by word before it counts.

Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcost.llm.wordhash import NOT_WORD, Words, window_hashes, words_of
from fleetcost.sources.tables import table_path

#: Benchmark windows in one broadcast; a larger benchmark is scanned in parts.
WINDOWS_AT_ONCE = 5_000_000
_FOUND = ["words", "spans", "items"]
_FOUND_TYPES = "words bigint, spans array<struct<first: int, last: int>>, items array<string>"
_ADDED = [*_FOUND, "n_hit", "contaminated"]


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of a folder occurs in its benchmark."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = find_benchmark_text(documents, spark.read.parquet(table_path(folder, "benchmark")), keep_text=False)
    return found.select(
        "doc_id",
        F.col("words").alias("n_words"),
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, size: int = 13, one_in: int = 20, keep_text: bool = True
) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    ``words``: its words; ``spans``: ranges of words inside an occurrence of a
    window, disjoint and in order; ``n_hit``: the words in them; ``items``: sorted
    ids of the items with an occurring window; ``contaminated``: at least one word
    in ``one_in`` is hit. NULL and empty texts, and items without words, match
    nothing. Repeated documents are kept. Other columns pass through, but for
    those named like the added ones and, without ``keep_text``, the text.
    """
    spark = documents.sparkSession
    result = documents.drop(*_ADDED).withColumn("text", F.col("text").cast("string"))
    parts = _windows(benchmark, size) or [{}]
    for k, part in enumerate(parts):
        result = _scan(result, spark.sparkContext.broadcast(part), keep_text or k < len(parts) - 1)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    result = result.withColumn("n_hit", hit)
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("words"))
    return result.withColumn("contaminated", contaminated)


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    clean = find_benchmark_text(documents, benchmark).where(~F.col("contaminated"))
    return clean.select([F.col(f"`{c}`") for c in documents.columns])


def _windows(benchmark: DataFrame, size: int) -> list[dict[int, dict[str, np.ndarray | list]]]:
    """Windows of the benchmark in parts of a bounded size: by length, sorted by hash."""
    parts, pending, count = [], {}, 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    for item, text in rows.toLocalIterator():
        for words in words_of(pa.array([text]), NOT_WORD):
            length = min(size, len(words.hashes))
            if not length:
                continue
            for at, key in enumerate(window_hashes(words.hashes, length).tolist()):
                window = pending.setdefault(length, {}).setdefault((key, _spelled(words, at, length)), set())
                count += not window
                window.add(item)
        if count >= WINDOWS_AT_ONCE:
            parts.append(_sorted(pending))
            pending, count = {}, 0
    return parts + [_sorted(pending)] * bool(pending)


def _sorted(windows: dict[int, dict]) -> dict:
    result = {}
    for length, found in windows.items():
        entries = sorted(found.items())
        keys = np.array([k for (k, _), _ in entries], np.uint64)
        near = np.zeros(1 << 22, bool)
        near[(keys >> np.uint64(42)).astype(np.int64)] = True
        texts, items = [t for (_, t), _ in entries], [sorted(i) for _, i in entries]
        result[length] = {"keys": keys, "near": np.packbits(near), "texts": texts, "items": items}
    return result


def _spelled(words: Words, first: int, size: int) -> bytes:
    ends = zip(words.first[first : first + size], words.last[first : first + size])
    return b" ".join(words.data[a:b].tobytes() for a, b in ends).lower()


def _scan(documents: DataFrame, shared, keep_text: bool) -> DataFrame:
    """Look up one part of the benchmark, adding to what earlier parts found."""
    earlier = "spans" in documents.columns
    kept = [c for c in documents.columns if c not in _FOUND and (keep_text or c != "text")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = {n: w | {"near": np.unpackbits(w["near"]).astype(bool)} for n, w in shared.value.items()}
        for batch in batches:
            sizes, spans, items = np.zeros(batch.num_rows, np.int64), {}, {}
            if earlier:
                for row, (s, i) in enumerate(zip(batch["spans"].to_pylist(), batch["items"].to_pylist())):
                    if s:
                        spans[row], items[row] = [(x["first"], x["last"]) for x in s], set(i)
            for words in words_of(batch["text"], NOT_WORD):
                sizes[words.row : words.row + len(words.bounds) - 1] = np.diff(words.bounds)
                for length, known in windows.items():
                    _look_up(words, length, known, spans, items)
            columns = [batch[c] for c in kept] + [
                pa.array(sizes),
                pa.array([_merged(spans.get(k, ())) for k in range(batch.num_rows)], span_type),
                pa.array([sorted(items.get(k, ())) for k in range(batch.num_rows)], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *_FOUND])

    span_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    kept_fields = documents.select([F.col(f"`{c}`") for c in kept]).schema.fields
    schema = StructType(kept_fields + StructType.fromDDL(_FOUND_TYPES).fields)
    return documents.mapInArrow(scan, schema)


def _look_up(words: Words, length: int, known: dict, spans: dict, items: dict) -> None:
    hashes = window_hashes(words.hashes, length)
    at = np.flatnonzero(known["near"][(hashes >> np.uint64(42)).astype(np.int64)])
    place = np.searchsorted(known["keys"], hashes[at])
    same = known["keys"][np.minimum(place, len(known["keys"]) - 1)] == hashes[at]
    at, place = at[same], place[same]
    for first, entry in zip(at.tolist(), place.tolist()):
        row = int(np.searchsorted(words.bounds, first, "right")) - 1
        if first + length > words.bounds[row + 1]:
            continue  # the window runs into the next document
        while entry < len(known["keys"]) and known["keys"][entry] == hashes[first]:
            if known["texts"][entry] == _spelled(words, first, length):
                begin = first - int(words.bounds[row])
                spans.setdefault(words.row + row, []).append((begin, begin + length))
                items.setdefault(words.row + row, set()).update(known["items"][entry])
            entry += 1


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    result: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if result and first <= result[-1]["last"]:
            result[-1]["last"] = max(last, result[-1]["last"])
        else:
            result.append({"first": first, "last": last})
    return result
