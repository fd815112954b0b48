"""Remove passages that already occur in an earlier document.

Seed and extend. Every window of ``size`` words has an anchor: the word
position in it whose short word sequence hashes lowest (winnowing). Equal windows
have equal anchors, so documents only need to meet on anchors, about one word in
twenty. Around a shared anchor a match extends both ways as far as the windows
that have this anchor reach; neighbouring ones join up to the maximal repeat.

Most matches extend all the way and are settled by one comparison. Where documents
that share an anchor differ next to it, each window on its own decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetcost.llm.store import free_names, key_filter, might_contain, stored
from fleetcost.llm.wordhash import Words, mix, row_of_each, window_hashes, words_of
from fleetcost.sources.tables import table_path

_ANCHOR_WORDS = 10
_SPACES = r"[\x20\x09-\x0D]+"


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of a folder without repeats of 50 words."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    kept = remove_repeats(documents)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _SPACES, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def remove_repeats(documents: DataFrame, size: int = 50) -> DataFrame:
    """Cut each word inside a window of ``size`` words that starts in a document
    with a smaller ``doc_id`` too.

    Adds ``n_words`` and ``n_removed`` and replaces ``text``; what stays of it is
    unchanged, white space included. Windows are those of the given texts, not of
    what is left. Copies within one document stay, and so do repeated rows of one
    ``doc_id``. A document without ``doc_id`` is left whole and counts for no
    other. NULL texts stay NULL. Other columns pass through.
    """
    if size <= _ANCHOR_WORDS:
        raise ValueError(f"size must be over {_ANCHOR_WORDS} words")
    text, spark = F.col("text").cast("string"), documents.sparkSession
    documents = documents.drop("n_words", "n_removed").withColumn("text", text)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")

    anchors = texts.select("doc_id", "text").mapInArrow(_anchors(size), "anchor bigint, around bigint, doc_id bigint")
    shared = stored(_shared(anchors), "shared-anchors")
    whole = spark.sparkContext.broadcast(key_filter(shared.where("not varied"), "around"))
    varied = spark.sparkContext.broadcast(key_filter(shared.where("varied"), "around"))

    matches = stored(texts.mapInArrow(_matches(size, whole, varied), "match bigint, doc_id bigint, text_key bigint, first int, last int"), "matches")
    earliest = matches.groupBy("match").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    later = matches.join(earliest.where("earliest < latest"), "match").where("doc_id > earliest")
    spans = later.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return _cut(documents, spans)


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, their rows, their anchors and the hash of each anchor's words."""
    row = row_of_each(words.bounds)
    start = np.flatnonzero(np.arange(len(row)) + size <= words.bounds[row + 1])
    seeds = window_hashes(words.hashes, _ANCHOR_WORDS)
    if not len(start):
        return start, row, start, seeds
    reach = size - _ANCHOR_WORDS + 1
    place = np.uint64((1 << 28) - 1)
    lowest, length = seeds & ~place | np.arange(len(seeds), dtype=np.uint64), 1
    while 2 * length <= reach:
        lowest, length = np.minimum(lowest[:-length], lowest[length:]), 2 * length
    lowest = np.minimum(lowest[start], lowest[start + reach - length])
    return start, row[start], (lowest & place).astype(np.int64), seeds


def _neighbourhoods(words: Words, size: int):
    """Runs of windows with one anchor: the first and last window of each run, its
    row and anchor, and a hash of all its words and the anchor's place in them."""
    start, row, anchor, seeds = _windows(words, size)
    if not len(start):
        return start, start, row[:0], seeds[:0], seeds[:0]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    whole = window_hashes(words.hashes, size)
    shape = ((last - first) << 20 | (anchor[new] - first)).astype(np.uint64)
    around = mix(whole[first] * np.uint64(0x9E3779B97F4A7C15) + mix(whole[last] + shape))
    return first, last, row[new], seeds[anchor[new]], around


def _anchors(size: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in words_of(batch["text"], lower=False):
                _, _, row, anchor, around = _neighbourhoods(words, size)
                doc_id = ids[words.row + row]
                order = np.lexsort((doc_id, around))  # of copies in a chunk the ends are enough
                near = around[order]
                edge = np.append(True, near[1:] != near[:-1]) | np.append(near[1:] != near[:-1], True) if len(near) else order > 0
                kept = order[edge]
                columns = [anchor[kept].view(np.int64), around[kept].view(np.int64), doc_id[kept]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "around", "doc_id"])

    return anchors


def _shared(anchors: DataFrame) -> DataFrame:
    """Anchor neighbourhoods that occur in several documents or in several forms."""
    same = anchors.groupBy("anchor", "around").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    forms = Window.partitionBy("anchor")
    same = same.withColumn("varied", F.min("around").over(forms) != F.max("around").over(forms))
    return same.where("varied or low < high").select("around", "varied")


def _matches(size: int, whole, varied):
    names = ["match", "doc_id", "text_key", "first", "last"]

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for words in words_of(batch["text"], lower=False):
                first, last, row, _, around = _neighbourhoods(words, size)
                single = might_contain(varied.value, around)
                run = might_contain(whole.value, around) & ~single
                count = (last - first + 1)[single]
                begin = np.repeat(first[single] - np.cumsum(count) + count, count) + np.arange(count.sum())
                hashes = window_hashes(words.hashes, size)[begin] if len(begin) else around[:0]
                match = np.concatenate([around[run], hashes])
                rows = np.concatenate([row[run], np.repeat(row[single], count)])
                begin, end = np.concatenate([first[run], begin]), np.concatenate([last[run], begin]) + size
                shift = words.bounds[rows]
                columns = [match.view(np.int64), ids[words.row + rows], keys[words.row + rows], *((x - shift).astype(np.int32) for x in (begin, end))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return matches


def _cut(documents: DataFrame, spans: DataFrame) -> DataFrame:
    id_, key, found = free_names(documents, "_id", "_key", "_spans")
    spans = spans.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key), F.col("spans").alias(found))
    same = (F.col("doc_id").cast("bigint") == F.col(id_)) & (F.xxhash64("text") == F.col(key))
    joined = documents.join(spans, same, "left").drop(id_, key)
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch["text"], batch[found]
            total, removed, changed = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), {}
            for words in words_of(texts, lower=False):
                total[words.row : words.row + len(words.bounds) - 1] = np.diff(words.bounds)
                for row in range(len(words.bounds) - 1):
                    if spans[words.row + row].is_valid:
                        changed[words.row + row], removed[words.row + row] = _without(words, row, spans[words.row + row].values)
            if changed:
                texts = pa.array([changed[k] if k in changed else t.as_py() for k, t in enumerate(texts)], pa.string())
            columns = [texts if n == "text" else batch[n] for n in names] + [pa.array(total), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "n_removed"])

    added = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return joined.mapInArrow(cut, StructType(documents.schema.fields + added))


def _without(words: Words, row: int, spans: pa.StructArray) -> tuple[str, int]:
    """The text of a row without the words in ``spans``, and how many those are."""
    low, high = words.bounds[row : row + 2]
    edges = np.zeros(high - low + 1, np.int64)
    np.add.at(edges, spans.field("first").to_numpy(), 1)
    np.add.at(edges, spans.field("last").to_numpy(), -1)
    gone = np.cumsum(edges[:-1]) > 0
    turn = np.diff(gone.astype(np.int8), prepend=0, append=0)
    starts = np.append(words.first[low:high], words.text_bounds[row + 1])
    parts, at = [], words.text_bounds[row]
    for first, last in zip(starts[turn == 1], starts[turn == -1]):
        parts.append(words.data[at:first].tobytes())
        at = last
    parts.append(words.data[at : words.text_bounds[row + 1]].tobytes())
    return b"".join(parts).decode(), int(gone.sum())
