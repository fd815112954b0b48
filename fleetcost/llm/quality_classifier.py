"""Text quality from compression with labelled text.

Two zstandard dictionaries are built, one from good and one from bad labelled
documents. A text that resembles good ones compresses better with theirs. The
difference of the two compressed sizes and how far the text compresses at all
(repetitive junk nearly vanishes), both relative to its length, become a score
through a logistic curve fitted to labelled documents outside the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetcost.llm.labels import held_out, labelled_sample
from fleetcost.sources.tables import table_path

#: Texts are compressed in pieces, so that the dictionary matters in long ones too.
_PIECE = 2_000
#: Bytes of labelled text in each dictionary, and of the samples taken from texts too long for their share.
_DICTIONARY, _SAMPLE = 2_000_000, 500
_LEVEL = 6


class Model(NamedTuple):
    good: bytes
    bad: bytes
    curve: np.ndarray


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score a folder's documents, learning from its labels outside the held-out fold."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    scored = score_quality(documents, learn_quality(documents, spark.read.parquet(table_path(folder, "labels"))))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def learn_quality(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit to a bounded sample of labelled documents (``quality`` 1 is good), none held out."""
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    known = labelled_sample(documents, labels.where(~held_out("doc_id")))
    return train([t.encode() for t in known["text"]], known["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row, judged by its whole text.

    NULL counts as empty text, and both get the score the curve has at length 0.
    A column named ``score`` is replaced; the others pass through.
    """
    names = [c for c in documents.columns if c != "score"]
    documents = documents.select([F.col(f"`{c}`") for c in names]).withColumn("text", F.col("text").cast("string"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sizes = _compressors(model)
        for batch in batches:
            measured = [_measure(text.as_buffer() or b"" if text.is_valid else b"", sizes) for text in batch["text"]]
            scores = _sigmoid(_features(np.array(measured, float).reshape(-1, 3)) @ model.curve)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, "score"])

    return documents.mapInArrow(score, StructType([*documents.schema.fields, StructField("score", DoubleType())]))


def _compressors(model: Model) -> list:
    import zstandard

    result = []
    for content in (model.good, model.bad):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=_LEVEL)
        result.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress)
    return result


def _measure(text, sizes: list) -> tuple[int, int, int]:
    """Length of a text and its sizes compressed like good and like bad ones."""
    view = memoryview(text)
    pieces = [view[k : k + _PIECE] for k in range(0, len(view), _PIECE)]
    return len(view), *(sum(len(compress(p)) for p in pieces) for compress in sizes)


def _features(measured: np.ndarray) -> np.ndarray:
    length, good, bad = measured.T + 20
    gain, left = (bad - good) / np.maximum(good, bad), np.log(good / length)
    return np.stack([np.ones_like(gain), gain, left, gain * left, left**2], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def train(texts: list[bytes], labels: np.ndarray) -> Model:
    """Half of the texts make the dictionaries, the other half fits the curve.

    Without texts of both kinds the score is the share of good ones, or 1.
    """
    if not len(labels) or labels.min() == labels.max():
        return Model(b" " * 8, b" " * 8, np.array([12.0 * labels.mean() - 6 if len(labels) else 6.0, 0, 0, 0, 0]))
    order = np.argsort(labels, kind="stable")
    first = np.zeros(len(labels), bool)
    first[order[::2]] = True
    content = [_dictionary([t for t, l, f in zip(texts, labels, first) if f and l == kind]) for kind in (1, 0)]
    model = Model(*content, np.zeros(5))
    sizes = _compressors(model)
    x = _features(np.array([_measure(t, sizes) for t, f in zip(texts, first) if not f], float))
    return model._replace(curve=_fit(x, labels[~first]))


def _dictionary(texts: list[bytes]) -> bytes:
    """The whole texts. One that is longer than its share gives samples from all over it."""
    share = max(_DICTIONARY // max(len(texts), 1), _SAMPLE)
    content: list[bytes] = []
    for text in texts:
        if len(text) <= share:
            content.append(text)
            continue
        count = share // _SAMPLE
        starts = ((np.arange(count) + 0.5) * (len(text) - _SAMPLE) / count).astype(int)
        content += [text[k : k + _SAMPLE] for k in starts]
    return b"\n".join(content).ljust(8)


def _fit(x: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps, each halved until it helps."""
    curve = np.zeros(x.shape[1])

    def loss(c: np.ndarray) -> float:
        return np.logaddexp(0, np.where(labels > 0, -1, 1) * (x @ c)).sum() + ridge / 2 * c @ c

    for _ in range(50):
        p = _sigmoid(x @ curve)
        slope = x.T @ (p - labels) + ridge * curve
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(curve)), slope)
        while loss(curve - step) > loss(curve) and np.abs(step).max() > 1e-6:
            step /= 2
        curve = curve - step
    return curve
