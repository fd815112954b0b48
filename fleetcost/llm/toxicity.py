"""Toxicity scores from subword embeddings.

Every word is the average of embeddings of its character n-grams (as UTF-8 bytes,
word ends included), read by a linear softmax. Embeddings and softmax are trained
together, in numpy, on documents labelled as a whole. Words that were never seen,
such as misspellings and inflections, share most n-grams with known ones.

One insult makes a long text toxic, so a document is judged by its worst word, not
by an average over all of them. Training starts from averages, which show where
the labels come from, and then moves to the worst word of each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm.labels import held_out, labelled_sample
from fleetcost.llm.wordhash import NOT_WORD, Words, row_of_each, words_of
from fleetcost.sources.tables import table_path

_BITS = 18
_SIZES = (3, 4, 5, 6)
_LEAST_TEXTS = 3  # an n-gram of fewer labelled texts says nothing
_PRIOR = 4  # neutral n-grams in every word, so that short ones need more evidence
_BYTES = np.random.Generator(np.random.PCG64(9)).integers(1, 2**63, 256, dtype=np.uint64)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score a folder's documents, learning from its labels outside the held-out fold."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", F.col("toxic").alias("label"))
    known = labelled_sample(documents, labels.where(~held_out("doc_id")))
    scored = score_toxicity(documents, train(known["text"], known["label"].to_numpy(float)))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every whole text.

    Texts without words, NULL among them, score as the mildest word would: 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst = np.full(batch.num_rows, -np.inf)
            for words in words_of(batch["text"], NOT_WORD):
                filled = np.flatnonzero(np.diff(words.bounds))
                if len(filled):
                    logits = _word_logits(words, shared.value)
                    worst[words.row + filled] = np.maximum.reduceat(logits, words.bounds[filled])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_sigmoid(worst))], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id bigint, score double")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def _grams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: buckets, and where each word's begin (then the end).

    Words are laid out with one mark between them, which is their first and last
    character. An n-gram may begin and end with it, but not have it inside.
    """
    length = words.last - words.first
    end = np.cumsum(length + 1)
    start = np.append(0, end)
    text = np.zeros(start[-1] + 1, np.uint8)
    at = np.arange(length.sum())
    number = np.repeat(np.arange(len(length)), length)
    inside = at - (end - length - np.arange(1, len(length) + 1))[number]
    text[at + number + 1] = words.data[words.first[number] + inside]
    text[(text >= 65) & (text <= 90)] += 32
    values, hashes = _BYTES[text], _BYTES[text]
    mark = text == 0
    broken = np.zeros(len(text), bool)
    for size in range(2, max(_SIZES) + 1):
        hashes = hashes[: len(text) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + values[size - 1 :]
        if size > 2:
            broken = broken[: len(hashes)] | mark[size - 2 : size - 2 + len(hashes)]
        if size in _SIZES:
            whole = np.flatnonzero(~broken[: len(hashes)])
            buckets = (hashes[whole] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _BITS)
            yield buckets.astype(np.int32), np.searchsorted(whole, start)


def _word_logits(words: Words, weights: np.ndarray) -> np.ndarray:
    total, count = np.zeros(len(words.first)), np.zeros(len(words.first))
    for buckets, bounds in _grams(words):
        sums = np.append(0.0, np.cumsum(weights[buckets]))
        total += np.diff(sums[bounds])
        count += np.diff(bounds)
    return total / (count + _PRIOR) + weights[-1]


class _Table(NamedTuple):
    """Distinct words with their n-grams, and texts with their distinct words."""

    grams: np.ndarray
    gram_word: np.ndarray
    words: int
    doc_word: np.ndarray
    doc_start: np.ndarray  # texts without words are left out
    labels: np.ndarray

    sizes: np.ndarray  # n-grams of each word

    def average(self, numbers: np.ndarray) -> np.ndarray:
        """Per word, the average number of its n-grams."""
        return np.bincount(self.gram_word, numbers[self.grams], self.words) / self.sizes

    def per_word(self) -> np.ndarray:
        return np.diff(self.doc_start, append=len(self.doc_word))


def train(texts, labels: np.ndarray, size: int = 8, rounds: int = 6, steps: int = 25) -> np.ndarray:
    """Fit embeddings and softmax to labelled texts; returns what scoring needs.

    A text's logit is linear in its n-grams, so a trained model boils down to one
    number per n-gram bucket and, last, one for the bias. One text in five only
    calibrates the scores.
    """
    result = np.zeros((1 << _BITS) + 1, np.float32)
    if not len(labels) or labels.min() == labels.max():
        result[-1] = 12.0 * (labels.mean() - 0.5) if len(labels) else 0.0
        return result
    table = _word_table(texts, labels)
    texts_with = np.bincount(table.doc_word, minlength=table.words)
    common = np.bincount(table.grams, texts_with[table.gram_word], 1 << _BITS) >= _LEAST_TEXTS
    own = common[table.grams]
    buckets, number = np.flatnonzero(common), np.cumsum(common) - 1
    table = table._replace(grams=number[table.grams[own]], gram_word=table.gram_word[own])
    aside = np.arange(len(table.labels)) % 5 == 4
    rng = np.random.default_rng(1)
    model = [rng.normal(0, 0.1, (len(buckets), size)), rng.normal(0, 0.5, (size, 2)), np.zeros(2)]
    model = [m.astype(np.float32) for m in model]
    moments = [np.zeros_like(m) for m in model]
    fitted = _texts(table, ~aside)
    for _ in range(steps):
        _step(model, moments, fitted, fitted.per_word())
    for _ in range(rounds):
        hardest = _worst_words(fitted, fitted.average(_numbers(model)), 8)
        for _ in range(steps):
            _step(model, moments, hardest, None)
    numbers, bias = _numbers(model), model[2][1] - model[2][0]
    worst = np.maximum.reduceat(table.average(numbers)[table.doc_word], table.doc_start) + bias
    result[buckets], result[-1] = numbers, bias + _calibrate(worst[aside], table.labels[aside])
    return result


def _numbers(model: list[np.ndarray]) -> np.ndarray:
    return model[0] @ (model[1][:, 1] - model[1][:, 0])


def _step(model: list[np.ndarray], moments: list[np.ndarray], table: _Table, length: np.ndarray | None, rate: float = 0.3) -> None:
    """One gradient step for all texts, on the average of their words or (no ``length``) the worst."""
    embeddings, softmax, bias = model
    logits = table.average(_numbers(model))[table.doc_word]
    each = table.per_word()
    balance = np.where(table.labels > 0, 0.5 / table.labels.sum(), 0.5 / (1 - table.labels).sum())
    if length is None:
        pooled = np.maximum.reduceat(logits, table.doc_start)
        share = logits == np.repeat(pooled, each)
    else:
        pooled = np.add.reduceat(logits, table.doc_start) / length
        share = np.repeat(1 / length, each)
    error = (_sigmoid(pooled + bias[1] - bias[0]) - table.labels) * balance
    push = np.bincount(table.doc_word, np.repeat(error, each) * share, table.words)
    by_gram = np.bincount(table.grams, (push / table.sizes)[table.gram_word], len(embeddings)).astype(np.float32)
    pull, total = by_gram @ embeddings, push.sum()
    slope = softmax[:, 1] - softmax[:, 0]
    gradients = [by_gram[:, None] * slope, np.stack([-pull, pull], 1), np.array([-total, total])]
    for parameter, gradient, moment in zip(model, gradients, moments):
        moment += gradient**2
        parameter -= rate * gradient / (np.sqrt(moment) + 1e-8)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The shift with which the scores of unseen texts add up to their labels."""
    if not len(labels):
        return 0.0
    low, high = -30.0, 30.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if _sigmoid(logits + middle).sum() > labels.sum() else (middle, high)
    return (low + high) / 2


def _texts(table: _Table, chosen: np.ndarray) -> _Table:
    """The same words with some of the texts."""
    each = table.per_word()
    start = np.append(0, np.cumsum(each[chosen]))[:-1]
    return table._replace(doc_word=table.doc_word[np.repeat(chosen, each)], doc_start=start, labels=table.labels[chosen])


def _worst_words(table: _Table, logits: np.ndarray, most: int) -> _Table:
    """The same texts with only their ``most`` highest-scoring words."""
    each = table.per_word()
    doc = np.repeat(np.arange(len(each)), each)
    order = np.lexsort((-logits[table.doc_word], doc))
    order = order[np.arange(len(doc)) - np.repeat(table.doc_start, each) < most]
    kept, doc_word = np.unique(table.doc_word[order], return_inverse=True)
    number = np.full(table.words, -1)
    number[kept] = np.arange(len(kept))
    own = number[table.gram_word] >= 0
    start = np.append(0, np.cumsum(np.minimum(each, most)))[:-1]
    return _Table(table.grams[own], number[table.gram_word[own]], len(kept), doc_word, start, table.labels, table.sizes[kept])


def _word_table(texts, labels: np.ndarray) -> _Table:
    hashes, rows, grams, owners = [], [], [], []
    known = np.zeros(0, np.uint64)
    for words in words_of(pa.array(texts, pa.string()), NOT_WORD):
        hashes.append(words.hashes)
        rows.append(row_of_each(words.bounds) + words.row)
        new, first = np.unique(words.hashes, return_index=True)
        fresh = np.zeros(len(words.hashes), bool)
        fresh[first[~np.isin(new, known)]] = True
        known = np.union1d(known, new)
        for buckets, bounds in _grams(words):
            own = np.diff(bounds)
            grams.append(buckets[np.repeat(fresh, own)])
            owners.append(np.repeat(words.hashes[fresh], own[fresh]))
    pairs = np.unique(np.concatenate(rows) * len(known) + np.searchsorted(known, np.concatenate(hashes)))
    doc, doc_word = np.divmod(pairs, max(len(known), 1))
    filled, start = np.unique(doc, return_index=True)
    owner = np.searchsorted(known, np.concatenate(owners))
    sizes = np.bincount(owner, minlength=len(known)) + _PRIOR
    return _Table(np.concatenate(grams), owner, len(known), doc_word, start, labels[filled], sizes)
