"""Token ids of a corpus as binary shards with constant-time access by key.

A shard holds documents of one key range, in ascending order of their keys:

    ids        little-endian, 2 bytes each if all fit, else 4
    directory  per document: key (int64), first id (int64); then the end
    index      per slot of a minimal perfect hash: fingerprint, document number
    hash       table sizes (int64) and bits of the hash
    footer     lengths of the above and the magic, as 8 numbers of 8 bytes

``documents_by_key`` looks keys up; ``read_shards`` returns every document.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcost.llm.keyed_hash import PerfectHash, fingerprints
from fleetcost.llm.store import stored
from fleetcost.llm.tokens import encoder, tokenizer_file
from fleetcost.sources.tables import table_path
from fleetcost.sources.workspace import job_dir

_MAGIC = 0x3153444B4F54
_MANIFEST = "shard int, path string, first_key bigint, documents bigint, tokens bigint"


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write a folder's documents as token shards and describe what the files hold."""
    return read_shards(write_shards(spark.read.parquet(table_path(folder, "documents"))))


def write_shards(
    documents: DataFrame, end_id: int = 2, tokenizer: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id``.

    Shards go to ``folder`` or to a new one under the session's shared folder.
    Returns the manifest: a row per shard with its path, first key, documents,
    tokens and ``start`` (the tokens in earlier shards). A repeated task writes a
    new file; the manifest names only those of tasks that counted. NULL and empty
    texts have only the end id. Documents without a ``doc_id`` come first and
    cannot be looked up; repeated ids are all kept, side by side.
    """
    vocabulary, folder = tokenizer_file(tokenizer), folder or job_dir(documents.sparkSession, "llm/tokens", fresh=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        width = 2 if max(encode.full.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        shard = TaskContext.get().partitionId()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"shard-{shard:05d}-{uuid.uuid4().hex}.tokens"
        keys, sizes, missing = [], [], 0
        with system.open_output_stream(f"{root}/{name}") as out:
            batch = first
            while batch is not None:
                missing += batch[0].null_count
                keys.append(batch[0].fill_null(0).to_numpy())
                for text in batch[1]:
                    ids = np.append(np.frombuffer(encode.encode(text.as_py()), "<u4"), np.uint32(end_id))
                    sizes.append(len(ids))
                    out.write(ids.astype(f"<u{width}").tobytes())
                batch = next(batches, None)
            keys = np.concatenate(keys)
            starts = np.concatenate([[0], np.cumsum(sizes)]).astype("<i8")
            _write_index(out, keys, starts, missing, width)
        row = [shard, os.path.join(folder, name), int(keys[min(missing, len(keys) - 1)]), len(keys), int(starts[-1])]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
            ["shard", "path", "first_key", "documents", "tokens"],
        )

    ordered = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = stored(ordered.mapInArrow(write, _MANIFEST), "token-manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _write_index(out, keys: np.ndarray, starts: np.ndarray, missing: int, width: int) -> None:
    unique, first = np.unique(keys[missing:].view(np.uint64), return_index=True)
    perfect = PerfectHash.build(unique)
    slots = perfect.find(unique)
    index = np.zeros(len(unique), [("mark", "<u4"), ("document", "<u4")])
    index["mark"][slots], index["document"][slots] = fingerprints(unique), first + missing
    sizes = perfect.sizes.astype("<i8")
    for part in (keys.astype("<i8"), starts, index, sizes, perfect.bits):
        out.write(part.tobytes())
    out.write(np.array([len(keys), missing, width, len(index), len(sizes), len(perfect.bits), 0, _MAGIC], "<i8").tobytes())


class Shard:
    """An open shard: its directory and index are in memory, its ids are not."""

    def __init__(self, path: str):
        system, path = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(path)
        end = self.file.size() - 64
        count, self.missing, self.width, slots, levels, bits, _, magic = np.frombuffer(self.file.read_at(64, end), "<i8").tolist()
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token shard")
        lengths = np.array([8 * count, 8 * (count + 1), 8 * slots, 8 * levels, bits])
        at = end - int(lengths.sum())
        keys, starts, index, sizes, bits = np.split(np.frombuffer(self.file.read_at(end - at, at), np.uint8), np.cumsum(lengths)[:-1])
        self.keys, self.starts = keys.view("<i8"), starts.view("<i8")
        self.index = index.view([("mark", "<u4"), ("document", "<u4")])
        self.hash = PerfectHash(sizes.view("<i8"), bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of the first document with each key, or -1."""
        keys = keys.astype(np.int64).view(np.uint64)
        slots = self.hash.find(keys)
        if not len(self.index):
            return slots
        found = self.index[slots]
        return np.where((slots >= 0) & (found["mark"] == fingerprints(keys)), found["document"].astype(np.int64), -1)

    def ids(self, document: int) -> np.ndarray:
        first, last = self.starts[document : document + 2].tolist()
        return np.frombuffer(self.file.read_at((last - first) * self.width, first * self.width), f"<u{self.width}")


def documents_by_key(manifest: DataFrame, keys: list[int]) -> dict[int, np.ndarray]:
    """Ids of a few documents by ``doc_id``; of repeated ids the first, of unknown ones none."""
    shards = manifest.orderBy("shard").select("path", "first_key").collect()
    near = np.searchsorted([s["first_key"] for s in shards], keys, "right") - 1
    found = {}
    for at in set(near.tolist()) - {-1}:
        shard, own = Shard(shards[at]["path"]), np.array(keys)[near == at]
        found |= {int(k): shard.ids(n) for k, n in zip(own, shard.find(own)) if n >= 0 and shard.keys[n] == k}
    return found


def read_shards(manifest: DataFrame) -> DataFrame:
    """Every document of the shards, read from the files through their index.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                shard = Shard(path)
                number = np.arange(len(shard.keys))
                known = number >= shard.missing
                first = np.where(known, shard.find(shard.keys), number)
                if (shard.keys[first] != shard.keys).any() or (first < 0).any():
                    raise ValueError(f"the index of {path} does not match its documents")
                digests = [zlib.crc32(shard.ids(n).astype("<u4").tobytes()) for n in number.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.keys, pa.int64(), mask=~known),
                        pa.array(shard.starts[:-1] + start),
                        pa.array(np.diff(shard.starts)),
                        pa.array(digests, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = manifest.select("path", "start").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
