"""Spelling variants: words of a corpus that are one edit apart, and the form they stand for.

The vocabulary is sorted, once as it is and once with its words reversed, and cut into
blocks. Words one edit apart share the first half or the last half, so each finds its
neighbours in the stretch of one of the lists that starts with the same half. There the
edit matrix is filled down the list, not word by word: its rows, three cells wide, belong
to the shared beginnings of adjacent words and are computed once for all of them. A
stretch whose beginning is already more than one edit away is skipped as a whole.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.store import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCK = 20_000  # list entries
_AT_ONCE = 4_000  # words that look for neighbours together
#: First characters of list entries: words as they are, and reversed ones.
_FORWARD, _REVERSED = "0", "1"
_NEAR = "word string, near bigint, other string, other_n bigint"


def group_spelling_variants(documents: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The form behind every word of the texts: ``word, form, root, n, n_near, form_n``.

    Words are maximal runs of Latin letters (U+00C0 to U+00FF included), with A-Z in lower
    case, of at least ``shortest`` characters and ``least`` occurrences. Of the words one
    inserted, deleted or replaced character away (``n_near`` of them), the most frequent
    one, at a tie the first in code-point order, is the ``form`` if it occurs at least
    ``ratio`` times as often as the word. ``root`` is the last of a chain of forms, the word
    itself if it has none. NULL and empty texts have no words, repeated rows count each
    time, and columns other than ``text`` are ignored.
    """
    if ratio < 2:
        raise ValueError("a form has to occur at least twice as often as its variant")
    vocabulary = stored(_vocabulary(documents, shortest, least), "vocabulary")
    near = _near_words(vocabulary).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    )
    words = vocabulary.join(near, "word", "left")
    close = -F.col("best.n") >= F.col("n") * ratio
    words = stored(words.select(
        "word", F.when(close, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(close, -F.col("best.n")).alias("form_n"),
    ), "word-forms")
    roots = _roots(words.where("form is not null").select("word", "form"))
    named = words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return named.select("word", "form", "root", "n", "n_near", "form_n")


def _vocabulary(documents: DataFrame, shortest: int, least: int) -> DataFrame:
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), 0)
    written = documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    lower = written.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return lower.where(F.col("n") >= least)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one. Each step doubles the distance covered; a form is
    several times as frequent as its variant, so chains are short and have no loops."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "form-roots")
        if roots.where("next is not null").isEmpty():
            return roots.drop("next")
        roots = roots.drop("next")


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word and block with words one edit away: their number and the most frequent one."""
    entries = F.array(F.concat(F.lit(_FORWARD), "word"), F.concat(F.lit(_REVERSED), F.reverse("word")))
    entries = vocabulary.select(F.explode(entries).alias("entry"), "n")
    blocks = -(-2 * vocabulary.count() // _BLOCK) or 1
    entries = stored(entries.repartitionByRange(blocks, "entry").withColumn("block", F.spark_partition_id()), "sorted-words")
    # Two words a block. Their number is the vocabulary's over 20,000.
    ranges = entries.groupBy("block").agg(F.min("entry"), F.max("entry")).orderBy("block").collect()
    ranges = entries.sparkSession.sparkContext.broadcast([tuple(r) for r in ranges])
    placed = entries.mapInArrow(_visits(ranges), "block int, entry string, n bigint, home boolean")
    return placed.groupBy("block").applyInArrow(_neighbours, _NEAR)


def _half(length: int) -> int:
    """How much of two words one edit apart, the shorter with this length, is their first half."""
    return length // 2


def _shared(entry: str) -> int:
    """Characters that an entry has in common with those of its neighbours that this list
    has to find, its mark included. They may be one character shorter."""
    length = len(entry) - 1
    return 1 + (_half(length - 1) if entry[0] == _FORWARD else length // 2)


def _visits(ranges):
    """Send each entry to its own block and, as a visitor, to others that may hold neighbours."""

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, lows, highs = zip(*ranges.value) if ranges.value else ((), (), ())
        common = [_common(low, high) for low, high in zip(lows, highs)]
        for batch in batches:
            found = []
            for entry, n, home in zip(*(batch[c].to_pylist() for c in ("entry", "n", "block"))):
                found.append((home, entry, n, True))
                start = entry[: _shared(entry)]
                for k in range(bisect_left(highs, start), bisect_right(lows, start + "\U0010ffff")):
                    if blocks[k] != home and _within_one_edit(common[k], entry):
                        found.append((blocks[k], entry, n, False))
            names = ["block", "entry", "n", "home"]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.string(), pa.int64(), pa.bool_()))], names)

    return visits


def _common(a: str, b: str) -> str:
    return a[: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))]


def _within_one_edit(start: str, entry: str) -> bool:
    """Whether something that begins with ``start`` can be one edit from the entry."""
    k = len(_common(start, entry))
    if k == len(start):
        return True
    replaced, added, left_out = (entry[k + 1 :], start[k + 1 :]), (entry[k:], start[k + 1 :]), (entry[k + 1 :], start[k:])
    return any(rest.startswith(begun) for rest, begun in (replaced, added, left_out))


class _List:
    """A block's entries in order, as characters and the beginnings that neighbours share."""

    def __init__(self, entries: list[str]):
        self.lengths = np.array([len(e) for e in entries], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.text = np.append(np.frombuffer("".join(entries).encode("utf-32-le"), np.uint32), np.uint32(0))
        self.shared = np.zeros(len(entries), np.int64)
        alike, depth = np.arange(1, len(entries)), 0
        while len(alike := alike[(self.at(alike, depth) == self.at(alike - 1, depth)) & (depth < self.lengths[alike - 1])]):
            depth += 1
            self.shared[alike] = depth

    def at(self, entry: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """Characters at a place; 0, which is none, beyond an entry's end."""
        return np.where(place < self.lengths[entry], self.text[np.minimum(self.starts[entry] + place, len(self.text) - 1)], 0)


def _neighbours(block: pa.Table) -> pa.Table:
    block = block.sort_by("entry")
    entries, n, home = block["entry"].to_pylist(), block["n"].to_numpy(), block["home"].to_numpy()
    words, ids = _List(entries), {}
    plain = [e[1:] if e[0] == _FORWARD else e[:0:-1] for e in entries]
    # First halves as numbers, for neighbours that are as long or longer, and for shorter ones.
    halves = np.array([[ids.setdefault(w[: _half(len(w) - less)], len(ids)) for less in (0, 1)] for w in plain], np.int64)
    forward = np.array([e[0] == _FORWARD for e in entries])
    start = np.array([_shared(e) for e in entries], np.int64)
    parts = []
    for k in range(0, len(entries), _AT_ONCE):
        asking = np.arange(k, min(k + _AT_ONCE, len(entries)))
        for one, other in _one_edit_apart(words, asking, start[asking]):
            keep = home[other]
            one, other = one[keep], other[keep]
            shorter, longer = words.lengths[other] < words.lengths[one], words.lengths[other] > words.lengths[one]
            alike = halves[one, shorter.astype(int)] == halves[other, longer.astype(int)]
            keep = alike == forward[one]  # a pair with the same first half is the forward list's
            parts.append((one[keep], other[keep]))
    one, other = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2
    rank = np.empty(len(entries), np.int64)
    rank[sorted(range(len(entries)), key=lambda i: (-n[i], plain[i]))] = np.arange(len(entries))
    order = np.lexsort((rank[other], one))
    one, other = one[order], other[order]
    asked, first, near = np.unique(one, return_index=True, return_counts=True)
    best = other[first]
    columns = [[plain[i] for i in asked], near, [plain[i] for i in best], n[best]]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], names=["word", "near", "other", "other_n"])


def _one_edit_apart(words: _List, asking: np.ndarray, start: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an asking entry and one that shares its first ``start`` characters and is one edit away.

    All askers go down the list together. At each depth they hold stretches of entries
    that share as many characters, each with three cells of the edit matrix: the costs
    of turning those characters into one fewer, as many, or one more of the asker's.
    """
    who = np.zeros(0, np.int64)
    low = high = who
    cells = np.zeros((3, 0), np.int8)
    depth, waiting = 0, np.unique(start)
    while len(who) or len(waiting):
        if not len(who):
            depth = int(waiting[0])
        if len(waiting) and depth == waiting[0]:
            waiting, fresh = waiting[1:], asking[start == depth]
            heads = np.append(np.flatnonzero(words.shared < depth), len(words.lengths))
            at = np.searchsorted(heads, fresh, "right") - 1
            who, low, high = np.concatenate([who, fresh]), np.concatenate([low, heads[at]]), np.concatenate([high, heads[at + 1]])
            cells = np.concatenate([cells, np.repeat(np.array([[1], [0], [1]], np.int8), len(fresh), axis=1)], axis=1)
        # Only a stretch's first entry can end here. Its cost is the cell at the asker's end.
        ends = words.lengths[low] == depth
        cell = words.lengths[who] - depth + 1
        near = ends & (cell >= 0) & (cell <= 2)
        near &= cells[np.clip(cell, 0, 2), np.arange(len(who))] == 1
        yield who[near], low[near]
        low = low + ends
        # Split the stretches by the next character.
        heads = np.flatnonzero(words.shared <= depth)
        first, last = np.searchsorted(heads, low), np.searchsorted(heads, high)
        count = last - first
        parent = np.repeat(np.arange(len(who)), count)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + first[parent]
        who, low, high, cells = who[parent], heads[child], np.append(heads, len(words.lengths))[child + 1], cells[:, parent]
        letter = words.at(low, depth)
        before = cells[0] + (words.at(who, depth - 1) != letter)
        fewer = np.minimum(before, cells[1] + 1)
        equal = np.minimum(np.minimum(cells[1] + (words.at(who, depth) != letter), cells[2] + 1), fewer + 1)
        more = np.minimum(cells[2] + (words.at(who, depth + 1) != letter), equal + 1)
        cells = np.minimum(np.stack([fewer, equal, more]), 2).astype(np.int8)
        going = cells.min(axis=0) <= 1
        who, low, high, cells = who[going], low[going], high[going], cells[:, going]
        depth += 1
