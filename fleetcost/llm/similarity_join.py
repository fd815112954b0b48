"""Exact Jaccard join of documents on sets of word shingles.

Two sets can only be similar if their rarest shingles overlap, so documents meet
on a short prefix of theirs, rarest first. Length and position of the common
shingle, then a bound on what the rest can share, rule out most pairs; every
remaining pair is compared once.

Groups of near copies are joined without pairing all their members: documents
that share a prefix shingle are first compared with one leader, the document
least different from the others. Only pairs that this leaves in different
components are looked at afterwards, so no link between components is missed.
Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcost.llm.components import components
from fleetcost.llm.store import free_names, key_filter, might_contain, stored
from fleetcost.llm.wordhash import mix, row_of_each, window_hashes, words_of
from fleetcost.sources.tables import table_path

_COUNTERS, _BLOCKS = 1 << 20, 64  # shingle frequencies: 4 MB at any corpus size
_PARTS = 64


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document of a folder, by 3-word shingles."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return link_similar(documents, words=3, percent=90).drop("text_key")


def link_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``.

    Returns per document ``doc_id``, ``text_key`` (hash of its text), ``n_shingles``
    and ``component_id``, the smallest ``doc_id`` reachable by links. A text with
    fewer words than a shingle is one shingle; NULL, empty and blank texts have
    none and link with nothing. Repeated rows share a component. A document
    without ``doc_id`` can link others but never names a component.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.xxhash64(F.col("text").cast("string")).alias("text_key"), F.col("text").cast("string")
    )
    described = stored(texts.mapInArrow(_describe(words), _DESCRIBED), "shingle-sets")
    sets = described.where("block is null").drop("block", "counts")
    frequencies = texts.sparkSession.sparkContext.broadcast(_frequencies(described.where("block is not null")))
    prefixes = texts.select("text").mapInArrow(_prefixes(words, percent, frequencies), "gram bigint, id bigint, size int, place int")
    meeting = stored(_with_leader(prefixes), "shared-shingles")
    verified = lambda pairs: stored(_verified(pairs, sets, texts, words, percent), "links")

    starred = meeting.where(_can_match(percent, "size", "place", "lead.size", "lead.place"))
    links = verified(starred.select(F.col("id").alias("a"), F.col("lead.id").alias("b")))
    rest = _across_components(meeting, components(links), percent)
    return _label(sets, components(links.unionByName(verified(rest))))


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Of each group that ``link_similar`` finds, the document with the smallest id.

    Documents without shingles and those without an id all stay. Rows that repeat
    both id and text count as one document. All columns are kept.
    """
    groups = link_similar(documents, words, percent)
    first = groups.where("n_shingles = 0 or doc_id is null or doc_id = component_id")
    id_, key, text_key = free_names(documents, "_id", "_key", "_text_key")
    first = first.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key)).distinct()
    keyed = documents.withColumn(text_key, F.xxhash64(F.col("text").cast("string")))
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col(id_)) & (F.col(text_key) == F.col(key))
    return keyed.join(first, same).dropDuplicates([id_, key]).select([F.col(f"`{c}`") for c in documents.columns])


def _overlap(percent: int, size: Column | str, other: Column | str) -> Column:
    """Common shingles that two sets of these sizes need at least."""
    return F.ceil((F.col(size) + F.col(other)) * percent / (100 + percent))


def _can_match(percent: int, size: str, place: str, other_size: str, other_place: str) -> Column:
    """Length and positional filters, with the common shingle as the first one."""
    need = _overlap(percent, size, other_size)
    long_enough = F.least(size, other_size) * 100 >= F.greatest(size, other_size) * percent
    return long_enough & (F.col(size) - F.col(place) >= need) & (F.col(other_size) - F.col(other_place) >= need)


_DESCRIBED = "doc_id bigint, text_key bigint, n_shingles bigint, id bigint, block int, counts binary"


def _shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per chunk: first row, rows, and the distinct shingles of each row with their row."""
    for words in words_of(texts):
        row, rows = row_of_each(words.bounds), len(words.bounds) - 1
        count = np.diff(words.bounds)
        whole = np.arange(len(row)) + size <= words.bounds[row + 1]
        grams = window_hashes(words.hashes, size)
        at = np.flatnonzero(whole[: len(grams)])
        row, grams = row[at], grams[at]
        for short in np.flatnonzero((count > 0) & (count < size)):
            first, last = words.bounds[short : short + 2]
            grams = np.append(grams, window_hashes(words.hashes[first:last], int(last - first)) + np.uint64(last - first))
            row = np.append(row, short)
        order = np.lexsort((grams, row))
        row, grams = row[order], grams[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
        yield words.row, rows, row[new], grams[new]


def _ids(rows: int, row: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set, and a hash that equal sets share."""
    size, total = np.bincount(row, minlength=rows), np.zeros(rows, np.uint64)
    if len(row):
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        total[row[first]] = np.add.reduceat(mix(grams + np.uint64(77)), first)
    return size, mix(total + size.astype(np.uint64)).view(np.int64)


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        names = ["doc_id", "text_key", "n_shingles", "id", "block", "counts"]
        for batch in batches:
            sizes, ids = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for start, rows, row, grams in _shingles(batch["text"], words):
                sizes[start : start + rows], ids[start : start + rows] = _ids(rows, row, grams)
                counts += np.bincount((grams >> np.uint64(44)).astype(np.int64), minlength=_COUNTERS)
            empty = pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())
            columns = [batch["doc_id"], batch["text_key"], pa.array(sizes), pa.array(ids, mask=sizes == 0), *empty]
            yield pa.RecordBatch.from_arrays(columns, names)
        parts = [p.astype("<u4").tobytes() for p in np.split(np.minimum(counts, 2**32 - 1), _BLOCKS)]
        none = [pa.nulls(_BLOCKS, pa.int64())] * 4
        columns = [*none, pa.array(range(_BLOCKS), pa.int32()), pa.array(parts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)

    return describe


def _frequencies(counts: DataFrame) -> np.ndarray:
    """Sum the tasks' shingle counts, block by block on the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), "<u4").astype(np.int64)
        parts = [np.minimum(s, 2**32 - 1).astype("<u4").tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])

    result = np.zeros((_BLOCKS, _COUNTERS // _BLOCKS), np.uint32)
    blocks = counts.select("block", "counts").repartition(_BLOCKS, "block")
    for block, part in blocks.mapInArrow(add, "block int, counts binary").collect():
        result[block] = np.frombuffer(part, "<u4")
    return result.reshape(-1)


def _prefixes(words: int, percent: int, frequencies):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for _, rows, row, grams in _shingles(batch["text"], words):
                size, ids = _ids(rows, row, grams)
                _, first = np.unique(ids, return_index=True)
                fresh = np.zeros(rows, bool)
                fresh[first] = ~np.isin(ids[first], seen)
                seen = np.union1d(seen, ids[fresh])
                at = np.flatnonzero(fresh[row])
                row, grams = row[at], grams[at]
                order = np.lexsort((grams, frequencies.value[(grams >> np.uint64(44)).astype(np.int64)], row))
                grams = grams[order]
                start = np.searchsorted(row, np.arange(rows))
                place = np.arange(len(row)) - start[row]
                short = place <= size[row] - -(-size[row] * percent // 100)
                row = row[short]
                columns = [grams[short].view(np.int64), ids[row], size[row].astype(np.int32), place[short].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "id", "size", "place"])

    return prefixes


def _with_leader(prefixes: DataFrame) -> DataFrame:
    """Prefix entries that meet another set, with the leader of their shingle.

    The leader has the shingle earliest in its prefix: it has the fewest rare
    shingles of its own, so it is the likeliest to be similar to the others.
    """
    by_gram = Window.partitionBy("gram").orderBy("place", "size", "id")
    lead = F.first(F.struct("id", "size", "place")).over(by_gram)
    return prefixes.withColumn("lead", lead).where("id <> lead.id")


def _sets_of(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, column: str) -> DataFrame:
    """Of the sets in pairs, each from one of its documents: all shingles (``grams``) or
    their numbers per hash range (``parts``)."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    chosen = stored(sets.join(ids, "id").groupBy("id").agg(F.min("text_key").alias("text_key")), "compared-texts")
    wanted = texts.sparkSession.sparkContext.broadcast(key_filter(chosen, "text_key"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            new, first = np.unique(keys, return_index=True)
            first = first[might_contain(wanted.value, new) & ~np.isin(new, seen)]  # of copies one is enough
            seen = np.union1d(seen, keys[first])
            batch = batch.take(pa.array(np.sort(first)))
            for start, rows, row, grams in _shingles(batch["text"], words):
                if column == "grams":
                    offsets, values = np.searchsorted(row, np.arange(rows + 1)), grams.view(np.int64)
                else:
                    offsets = np.arange(rows + 1) * _PARTS
                    values = np.bincount(row * _PARTS + (grams >> np.uint64(58)).astype(np.int64), minlength=rows * _PARTS)
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values, pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["text_key"][start : start + rows], lists], ["text_key", column])

    found = texts.select("text_key", "text").mapInArrow(read, f"text_key bigint, {column} array<bigint>")
    return found.join(chosen, "text_key").dropDuplicates(["text_key"]).select("id", column)


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs that are similar. Before shingles are compared, their numbers per hash
    range bound how many two sets can share."""
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "pairs")

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        found = stored(_sets_of(pairs, sets, texts, words, column), f"compared-{column}")
        for side in "ab":
            pairs = pairs.join(found.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    total = lambda counts: F.aggregate(counts, F.lit(0).cast("bigint"), lambda n, x: n + x)
    at_most = total(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)))
    possible = with_both(pairs, "parts").where(at_most * (100 + percent) >= (total(F.col("parts_a")) + total(F.col("parts_b"))) * percent)
    # Only pairs that are left are worth storing and sending shingles for.
    pairs = with_both(stored(possible.select("a", "b"), "possible-pairs"), "grams")
    both = F.size("grams_a") + F.size("grams_b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return pairs.where(common * (100 + percent) >= both * percent).select("a", "b")


def _across_components(meeting: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix shingle and pass the filters, but not yet a component.

    One side of such a pair is outside its leader's component. Sizes that fit a
    shingle's place are part of the join key, as ranges of 2 %.
    """
    # Leaders are not among them: all their pairs have been compared.
    entries = meeting.select("gram", "id", "size", "place", F.col("lead.id").alias("lead"))
    entries = entries.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    leading = roots.select(F.col("id").alias("lead"), F.col("root").alias("lead_root"))
    entries = entries.join(leading, "lead", "left").withColumn("lead_root", F.coalesce("lead_root", "lead"))
    entries = stored(entries, "open-shingles")
    most = (F.col("size") - F.col("place")) * (100 + percent) / percent - F.col("size")
    most = F.least(most, F.col("size") * 100 / percent)
    outside = entries.where("root <> lead_root").withColumn("least", F.col("size") * percent / 100).withColumn("most", most)
    outside = outside.where("most >= least").withColumn(
        "sizes", F.explode(F.sequence(_size_range(F.col("least") * 0.999), _size_range(F.col("most") * 1.001)))
    )
    others = entries.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "place", "root")])
    others = others.withColumn("sizes", _size_range(F.col("other_size")))
    pairs = outside.join(others, ["gram", "sizes"]).where(F.col("root") != F.col("other_root"))
    pairs = pairs.where(_can_match(percent, "size", "place", "other_size", "other_place"))
    return pairs.select(F.col("id").alias("a"), F.col("other_id").alias("b"))


def _size_range(size: Column) -> Column:
    return F.floor(F.log(size) * 50)


def _label(sets: DataFrame, roots: DataFrame) -> DataFrame:
    first = sets.where("id is not null").groupBy("id").agg(F.min("doc_id").alias("first"))
    first = first.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    lowest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    named = first.join(lowest, "root").select("id", "component_id")
    result = sets.join(named, "id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "text_key", "n_shingles", "component_id")
