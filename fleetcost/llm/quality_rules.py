"""Quality rules: text statistics and a decision list learned from labelled ones.

The list is grown by sequential covering. Each rule is a conjunction of
thresholds that describes low-quality texts: conditions are added while they help
on two thirds of the labelled rows and pruned back on the other third. Rows that a
rule covers are set aside before the next one is grown. The result is an ordered
Spark conditional expression, so applying it costs no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm.store import stored
from fleetcost.llm.wordhash import mix, row_of_each, window_hashes, words_of
from fleetcost.sources.tables import table_path

#: Labelled rows a list is learned from at most; it has a few dozen thresholds.
LABELLED_ROWS = 60_000
#: What a text is counted by, and the ratios that rules are made of.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_lines", "n_capitals", "n_marks", "n_digits", "n_distinct_words")
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
}


class Condition(NamedTuple):
    ratio: str
    above: bool
    threshold: float

    def column(self) -> Column:
        part, whole = RATIOS[self.ratio]
        limit = F.lit(self.threshold) * F.greatest(F.col(whole), F.lit(1))
        return F.col(part) >= limit if self.above else F.col(part) < limit

    def holds(self, ratios: dict[str, np.ndarray]) -> np.ndarray:
        return (ratios[self.ratio] >= self.threshold) == self.above


Rule = list[Condition]


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a folder pass the fixed limits and the learned rules."""
    counted = stored(text_statistics(spark.read.parquet(table_path(folder, "documents"))), "text-statistics")
    rules = learn_rules(counted, spark.read.parquet(table_path(folder, "labels")))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return counted.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & passes(rules)).alias("kept"))


def passes(rules: list[Rule]) -> Column:
    """The decision list over ``text_statistics``: the first rule that holds rejects."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        verdict = verdict.when(holds, F.lit(False))
    return verdict.otherwise(F.lit(True))


def learn_rules(counted: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn what low quality (``quality`` 0) looks like from labelled statistics.

    At most ``rows`` labelled documents are used, picked by a hash of their id.
    Without labels of both kinds there are no rules, and everything passes.
    """
    labels = labels.where("quality is not null").select("doc_id", "quality")
    known = counted.join(labels, "doc_id").orderBy(F.xxhash64("doc_id")).limit(rows).toPandas()
    return grow_rules(known, (known["quality"] == 0).to_numpy())


def grow_rules(counts: pd.DataFrame, low: np.ndarray, precision: float = 0.9, most: int = 20) -> list[Rule]:
    """Sequential covering. A rule counts if it is right on ``precision`` of unseen rows."""
    ratios = {k: (counts[a] / counts[b].clip(lower=1)).to_numpy(float) for k, (a, b) in RATIOS.items()}
    unseen = np.arange(len(low)) % 3 == 0
    left, rules = np.ones(len(low), bool), []
    while len(rules) < most and (low & left & ~unseen).any():
        rule = _grow(ratios, low, left & ~unseen)
        rule = _prune(rule, ratios, low, left & unseen)
        covered = left & _holds(rule, ratios)
        judged = covered & unseen
        if not rule or not judged.any() or low[judged].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _holds(rule: Rule, ratios: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(ratios) for c in rule]) if rule else np.zeros(len(next(iter(ratios.values()))), bool)


def _grow(ratios: dict[str, np.ndarray], low: np.ndarray, rows: np.ndarray, longest: int = 4) -> Rule:
    """Add the condition with the most information gained on low-quality rows, again and again."""
    rule: Rule = []
    while len(rule) < longest and (rows & ~low).any():
        share = np.log2(low[rows].mean())
        best = (0.0, None)
        for ratio, values in ratios.items():
            own, bad = values[rows], low[rows]
            for threshold in np.unique(np.quantile(np.concatenate([own, own[bad]]), np.linspace(0, 1, 129), method="nearest")):
                for above in (True, False):
                    held = (own >= threshold) == above
                    hits = np.count_nonzero(held & bad)
                    if hits:
                        gain = hits * (np.log2(hits / np.count_nonzero(held)) - share)
                        best = max(best, (gain, Condition(ratio, above, float(threshold))), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        rows = rows & best[1].holds(ratios)
    return rule


def _prune(rule: Rule, ratios: dict[str, np.ndarray], low: np.ndarray, rows: np.ndarray) -> Rule:
    """The beginning of the rule that separates unseen rows best."""

    def worth(length: int) -> float:
        held = rows & _holds(rule[:length], ratios)
        return 2 * low[held].mean() - 1 if held.any() else -1.0

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))] if rule else rule


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts per document over its whole text; ``doc_id`` and a column per count.

    Words are runs without white space. ``word_chars``: code points in words;
    ``n_symbols``: of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an
    earlier line; ``n_repeat_words``: words in three-word windows found twice or
    more. A NULL or blank text counts 0 throughout. Each row is counted by itself.
    """
    columns = ["doc_id", *COUNTS, *MORE_COUNTS]
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(_count, ", ".join(f"{c} bigint" for c in columns))


def _bytes(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_SYMBOLS = _bytes("#*$%&|<>")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes("".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()))
_CHARACTERS = np.ones(256, bool)  # first bytes of code points that are not white space
_CHARACTERS[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*COUNTS, *MORE_COUNTS]
    for batch in batches:
        counts = {n: np.zeros(batch.num_rows, np.int64) for n in names}
        texts = batch["text"]
        for words, lines in zip(words_of(texts, lower=False), words_of(texts, b"\n", lower=False)):
            rows = slice(words.row, words.row + len(words.bounds) - 1)
            row = row_of_each(words.bounds)
            for name, kind in (
                ("word_chars", _CHARACTERS), ("n_symbols", _SYMBOLS), ("n_capitals", _CAPITALS), ("n_marks", _MARKS), ("n_digits", _DIGITS),
            ):
                at = np.flatnonzero(kind[words.data])
                counts[name][rows] = np.diff(np.searchsorted(at, words.text_bounds))
            counts["n_words"][rows] = np.diff(words.bounds)
            counts["n_distinct_words"][rows] = _distinct(row, words.hashes, len(words.bounds) - 1)
            filled = np.searchsorted(words.first, lines.first) < np.searchsorted(words.first, lines.last)
            line_row = row_of_each(lines.bounds)[filled]
            counts["n_lines"][rows] = np.bincount(line_row, minlength=len(words.bounds) - 1)
            distinct = _distinct(line_row, lines.hashes[filled], len(words.bounds) - 1)
            counts["n_dup_lines"][rows] = counts["n_lines"][rows] - distinct
            counts["n_repeat_words"][rows] = np.bincount(row[_repeated(words.hashes, row, 3)], minlength=len(words.bounds) - 1)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(counts[n]) for n in names)], ["doc_id", *names])


def _keys(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _distinct(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    _, first = np.unique(_keys(row, hashes), return_index=True)
    return np.bincount(row[first], minlength=rows)


def _repeated(hashes: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window that occurs twice or more in their row."""
    inside = np.zeros(len(row), bool)
    if len(row) < size:
        return inside
    at = np.flatnonzero(row[: len(row) - size + 1] == row[size - 1 :])
    keys = _keys(row[at], window_hashes(hashes, size)[at])
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    again = at[order[np.append(equal, False) | np.append(False, equal)]] if len(at) else at
    for k in range(size):
        inside[again + k] = True
    return inside
