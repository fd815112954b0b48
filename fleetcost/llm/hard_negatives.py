"""Hard negatives for contrastive training, from exact integer inner products.

Components are whole numbers in two's complement, so a vector is a handful of bit
planes and an inner product is a sum over planes of the anchor's components at set bits.
For every eight dimensions of the anchors those sums are tabled for all 256 patterns;
a candidate's packed bytes look them up, and shifting and adding over planes gives the
full score, exactly.

Every anchor is scored against every row, in blocks of bounded size. Rows of an anchor's
own label are scored first and give its positives, the others then give the negatives
whose scores stand close enough to each positive's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.store import stored

_ROWS, _ANCHORS = 2048, 512  # per block
_SLICE = 256  # candidates scored at once
_LARGEST = 1 << 24  # of a component after scaling; its sums stay exact in 64 bits

_POSITIVE = "anchor_id bigint, positive_id bigint, positive_score bigint"
_NEGATIVE = f"{_POSITIVE}, negative_id bigint, negative_score bigint"


def mine_hard_negatives(
    embeddings: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """The best negatives of every anchor and positive, by ``vec_id``, ``embedding`` and ``label``.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``. A score is the inner
    product of components ``floor(scale * x)``; higher scores come first, equal ones by
    smaller ``vec_id``. An anchor's positives are its first other rows of the same label.
    Its negatives for one of them are the first rows of other labels that score between
    ``low`` and ``high`` percent of it, ranked from 1.

    Rows with a NULL id, label, vector or component, or a component that is not finite,
    take no part. Missing dimensions of shorter vectors count as 0. Rows that repeat an
    id count once, as the one with the smallest label and vector. Scaled components of
    more than 24 bits end the job in error. Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>").alias("x"))
    unusable = F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where("vec_id is not null and label is not null and x is not null").where(~unusable)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.label", "row.x")
    whole = stored(rows.select("vec_id", "label", F.transform("x", lambda x: F.floor(x * scale)).alias("x")), "whole-vectors")

    anchor = F.pmod("vec_id", F.lit(every)) == 0
    size = whole.agg(F.count("*"), F.count_if(anchor), F.max(F.size("x")), F.max(F.array_max("x")), F.min(F.array_min("x"))).first()
    count, anchors, width, largest, smallest = (n or 0 for n in size)
    if max(largest, -smallest) > _LARGEST:
        raise ValueError(f"components of up to {max(largest, -smallest)} after scaling; {_LARGEST} is the largest that is scored exactly")
    planes = max(largest, -smallest - 1).bit_length() + 1
    blocks = -(-count // _ROWS) or 1, -(-anchors // _ANCHORS) or 1
    packed = stored(whole.mapInArrow(_pack(width, planes), "vec_id bigint, label bigint, bits binary"), "bit-planes")

    def scored(anchors: DataFrame, find, schema: str) -> DataFrame:
        """Run ``find`` on every pair of an anchor block and a row block."""
        block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        every_block = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = anchors.withColumn("part", block(blocks[1])).withColumn("row_part", every_block(blocks[0]))
        right = packed.withColumn("row_part", block(blocks[0])).withColumn("part", every_block(blocks[1]))
        keys = ["part", "row_part"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(find, schema)

    chosen = whole.where(anchor)
    near = stored(_first(scored(chosen, _find_positives(width, planes, positives), _POSITIVE), "positive", ["anchor_id"], positives), "positives")
    known = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    found = scored(chosen.join(known, "vec_id"), _find_negatives(width, planes, negatives, low, high), _NEGATIVE)
    ranked = _first(found, "negative", ["anchor_id", "positive_id"], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _first(found: DataFrame, kind: str, keys: list[str], most: int) -> DataFrame:
    """The first ``most`` of all blocks' finds for each key."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors as rows, filled up with zeros to full groups of eight."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    result = np.zeros((len(vectors), -(-width // 8) * 8), np.int64)
    result[np.arange(result.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return result


def _pack(width: int, planes: int):
    """Each vector's bit planes, lowest first, with eight dimensions to a byte."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["x"], width)
            bits = [np.packbits((vectors >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in range(planes)]
            rows = [row.tobytes() for row in np.concatenate(bits, axis=1)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(rows, pa.binary())], ["vec_id", "label", "bits"])

    return pack


class _Candidates:
    """A block of packed rows in order of their ids."""

    def __init__(self, table: pa.Table, width: int, planes: int):
        table = table.sort_by("vec_id")
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        groups = -(-width // 8)
        self.bytes = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(len(self.ids), planes, groups)


def _subset_sums(vectors: np.ndarray) -> np.ndarray:
    """By group of eight dimensions and byte: every anchor's sum over the byte's set bits."""
    groups = vectors.T.reshape(-1, 8, len(vectors))
    sums = np.zeros((len(groups), 256, len(vectors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums.astype(np.int32) if np.abs(sums).max(initial=0) * len(groups) < 1 << 31 else sums


def _scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Scores of candidates (rows) with anchors (columns)."""
    rows, planes, groups = packed.shape
    total = np.zeros((rows, sums.shape[2]), np.int64)
    for start in range(0, rows, _SLICE):
        part = packed[start : start + _SLICE]
        here = total[start : start + _SLICE]
        for plane in reversed(range(planes)):
            found = np.zeros(here.shape, sums.dtype)
            for group in range(groups):
                found += sums[group].take(part[:, plane, group], axis=0)
            # The highest plane is the sign's, which counts below zero.
            np.add(here << 1, found if plane < planes - 1 else -found, out=here)
    return total


def _best(scores: np.ndarray, fits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per column, the rows of its highest fitting scores one after another; equal ones in row order."""
    least = np.iinfo(np.int64).min
    left, columns = np.where(fits, scores, least), np.arange(scores.shape[1])
    for _ in range(min(most, len(scores))):
        row = left.argmax(axis=0)
        there = np.flatnonzero(left[row, columns] > least)
        if not len(there):
            return
        yield there, row[there]
        left[row, columns] = least


def _table(parts: list[tuple[np.ndarray, ...]], schema: str) -> pa.Table:
    names = [c.split()[0] for c in schema.split(", ")]
    columns = zip(*parts) if parts else [[np.zeros(0, np.int64)]] * len(names)
    return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in columns], names=names)


def _find_positives(width: int, planes: int, most: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        parts = []
        if len(anchors) and len(rows):
            vectors, ids, labels = _matrix(anchors["x"], width), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            others = _Candidates(rows, width, planes)
            for label in np.intersect1d(labels, others.labels):
                mine, same = np.flatnonzero(labels == label), np.flatnonzero(others.labels == label)
                scores = _scores(_subset_sums(vectors[mine]), others.bytes[same])
                for anchor, row in _best(scores, others.ids[same, None] != ids[mine], most):
                    parts.append((ids[mine[anchor]], others.ids[same[row]], scores[row, anchor]))
        return _table(parts, _POSITIVE)

    return find


def _find_negatives(width: int, planes: int, most: int, low: int, high: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        parts = []
        if len(anchors) and len(rows):
            ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            others = _Candidates(rows, width, planes)
            scores = _scores(_subset_sums(_matrix(anchors["x"], width)), others.bytes)
            differs = others.labels[:, None] != labels
            near = anchors["near"].combine_chunks()
            starts, near = near.offsets.to_numpy() - near.offsets[0].as_py(), near.flatten()
            positive, score = near.field("positive_id").to_numpy(), near.field("positive_score").to_numpy()
            for k in range(np.diff(starts).max()):
                mine = np.flatnonzero(np.diff(starts) > k)
                at = starts[mine] + k
                mark, here = score[at], scores[:, mine]
                fits = differs[:, mine] & (100 * here >= low * mark) & (100 * here <= high * mark)
                for anchor, row in _best(here, fits, most):
                    parts.append((ids[mine[anchor]], positive[at[anchor]], mark[anchor], others.ids[row], here[row, anchor]))
        return _table(parts, _NEGATIVE)

    return find
