"""Fuzzy deduplication of lines across documents, in DataFrame operations only.

Two lines are similar by the Jaccard similarity of their shingles: eight characters
from every position on, the seven before the line's start included, so that each
character counts in eight of them.

To find such lines, a signature is made of fewer shingles, which still cover the
whole line: those from each word's start on and, in longer words, from every
character after the eighth. It is the dozen lowest hashes of them; every three
neighbours in it make a band, whatever their rank, so an extra low hash on one side
does not misalign the rest. Lines that share a band are compared with one of its leaders,
the lines most like the others, then with all that this leaves in different
components. So no link between components is missed, and groups of near copies are
not paired throughout. Where only two lines share a band, they are compared at once.
Of each component one line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcost.llm.components import components
from fleetcost.llm.store import free_names, stored
from fleetcost.sources.tables import table_path

_BEFORE = "\n" * 7  # no line holds these
_SIGNING = r"(?s)(?=(\S.{0,7}+))(?:(?<!\S)\S{1,8}+|\S)"
_LOWEST, _BAND = 12, 3
_BANDS = [f"band{k}" for k in range(_LOWEST - _BAND + 1)]
_WORDS = 32  # of 64 bits each in a line's bitmap
_LEADERS = 4  # of a band
_SLOTS = 20  # bits of a broadcast filter: a million keys at most


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder without lines that others have already."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return drop_similar_lines(documents).select("doc_id", "n_lines", "n_removed", "text")


def drop_similar_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one line of each group of lines that are similar by ``percent``.

    The line that stays is the first one in the document with the smallest
    ``doc_id``. ``text`` is replaced, ``n_lines`` and ``n_removed`` are added, other
    columns pass through, and no document is dropped, even if no line is left.
    Blank lines stay and count as lines. NULL texts stay NULL and have none.
    Rows repeated with id and text keep the same lines.
    """
    documents = documents.drop("n_lines", "n_removed").withColumn("text", F.col("text").cast("string"))
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.where(F.col("line").rlike(r"\S")).withColumn("line_key", F.xxhash64("line"))
    distinct = stored(_signatures(lines), "lines")
    similar = components(_similar(distinct, lines, percent)).select(F.col("id").alias("line_key"), F.col("root").alias("group"))
    repeated = distinct.where("copies > 1").select("line_key").join(similar, "line_key", "left_anti")
    groups = stored(similar.unionByName(repeated.withColumn("group", F.col("line_key"))), "line-groups")
    return _without(documents, _surplus(lines, groups))


def _signatures(lines: DataFrame) -> DataFrame:
    """One row per distinct line with its bands. Lines with few shingles have one band of all."""
    shingles = F.transform(F.regexp_extract_all("line", F.lit(_SIGNING), 1), lambda s: F.xxhash64(s))
    lowest = F.slice(F.sort_array(F.array_distinct(shingles)), 1, _LOWEST)
    signed = lines.select("line_key", lowest.alias("lowest"))
    at = lambda k: F.get("lowest", F.lit(k))
    bands = [F.when(F.size("lowest") < _BAND, F.xxhash64("lowest")).otherwise(F.xxhash64(*(at(n) for n in range(_BAND))))]
    for k in range(1, len(_BANDS)):
        bands.append(F.when(F.size("lowest") >= k + _BAND, F.xxhash64(*(at(k + n) for n in range(_BAND)))))
    signed = signed.select("line_key", *(b.alias(name) for b, name in zip(bands, _BANDS)))
    return signed.groupBy("line_key").agg(F.count("*").alias("copies"), *(F.min(b).alias(b) for b in _BANDS))


def _similar(distinct: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Links between lines that share a band and are similar, enough to join their components."""
    banded = distinct.select("line_key", F.explode(F.array(*_BANDS)).alias("band")).where("band is not null")
    shared = stored(_met(banded), "shared-bands")
    couples = shared.where("lines = 2").groupBy("band").agg(F.max("line_key").alias("a"), F.min("line_key").alias("b"))
    crowded = shared.where("lines > 2").drop("lines")
    keys = shared.groupBy("line_key").agg(F.max(F.col("lines") > 2).alias("crowded"))
    compared = _thinned(lines, keys).select("line_key", "line").join(keys, "line_key").dropDuplicates(["line_key"])
    compared = stored(compared, "compared-lines")
    outlines = stored(_outlines(compared.where("crowded")), "line-outlines")
    meeting = stored(_ranked(crowded.join(outlines, "line_key")), "ranked-bands")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "line-pairs")
        for side in "ab":
            pairs = pairs.join(compared.select(F.col("line_key").alias(side), F.col("line").alias(f"{side}_line")), side)
        return stored(pairs.where(_alike("a_line", "b_line", percent)).select("a", "b"), "line-links")

    links = verified(_with_leaders(meeting, outlines, percent).unionByName(couples.select("a", "b")))
    return links.unionByName(verified(_across_components(meeting, components(links), outlines, percent)))


def _met(banded: DataFrame) -> DataFrame:
    """Bands of several lines. Those of the same lines become one, named by its lines.

    Near copies share most of their bands, which would all give the same pairs.
    """
    together = Window.partitionBy("band")
    met = banded.select("line_key", F.count("*").over(together).alias("lines"), F.bit_xor("line_key").over(together).alias("band"))
    return met.where("lines > 1").distinct()


def _outlines(compared: DataFrame) -> DataFrame:
    """Per line, the number of its shingles and a bitmap in which each of them flips one bit."""
    hashes = compared.select("line_key", F.explode(_shingles("line")).alias("h"))
    bit = "shiftleft(1L, cast(shiftrightunsigned(h, 58) as int))"
    words = [F.expr(f"coalesce(bit_xor({bit}) filter (where (h & {_WORDS - 1}) = {k}), 0L)").alias(f"bits{k}") for k in range(_WORDS)]
    return hashes.groupBy("line_key").agg(F.count("*").alias("size"), *words)


def _differing(side: str, other: str) -> Column:
    """Bits in which two bitmaps differ: at most the number of shingles that only one line has.

    Added up as doubles, which is exact here: sums of integers are checked for overflow, at many times the cost.
    """
    return F.expr(" + ".join(f"double(bit_count({side}bits{k} ^ {other}bits{k}))" for k in range(_WORDS)))


def _ranked(entries: DataFrame) -> DataFrame:
    """The lines of each band with their ``place`` in it, those most like the rest first.

    Near copies of one text differ least from that text, so it links most of them.
    To find it, every line is measured against one line of each of its bands, drawn
    by hash. The sum over the bands ranks it, so a group's bands agree on the first.
    """
    outline = [c for c in entries.columns if c not in ("line_key", "band")]
    drawn = F.min(F.struct(F.xxhash64("line_key", "band").alias("draw"), *outline)).over(Window.partitionBy("band"))
    likeness = 1 - _differing("", "drawn.") / (F.col("size") + F.col("drawn.size"))
    measured = stored(entries.withColumn("drawn", drawn).select("line_key", "band", likeness.alias("likeness")), "measured-lines")
    ranks = measured.groupBy("line_key").agg(F.sum("likeness").alias("rank"))
    best_first = Window.partitionBy("band").orderBy(F.desc("rank"), "line_key")
    ranked = measured.select("line_key", "band").join(ranks, "line_key")
    return ranked.select("line_key", "band", F.row_number().over(best_first).alias("place"), F.first("line_key").over(best_first).alias("lead"))


def _possible(entries: DataFrame, others: DataFrame, outlines: DataFrame, where: str, percent: int) -> DataFrame:
    """Pairs within a band whose bitmaps do not rule out that they are similar.

    No column is ever NULL. Saying so spares the join a check per column and pair; with
    them its code is too long for the JVM to compile, and many times slower.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.join(outlines, "line_key")
        return rows.select("band", *(F.coalesce(c, F.lit(0)).alias(f"{name}_{c}") for c in rows.columns if c != "band"))

    alike = _differing("a_", "b_") * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)
    return side(entries, "a").join(side(others, "b"), "band").where(where).where(alike)


def _with_leaders(meeting: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Each line with the most similar of its bands' leaders before it."""
    leaders = meeting.where(F.col("place") <= _LEADERS)
    pairs = _possible(meeting.where("place > 1"), leaders, outlines, "b_place < a_place", percent)
    unlike = _differing("a_", "b_") / (F.col("a_size") + F.col("b_size"))
    nearest = pairs.groupBy("band", F.col("a_line_key").alias("a")).agg(F.min(F.struct(unlike.alias("unlike"), F.col("b_line_key").alias("b"))).alias("nearest"))
    return nearest.select("a", "nearest.b")


def _across_components(meeting: DataFrame, roots: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band but not yet a component. One side of each is outside the first leader's."""
    entries = meeting.drop("place").join(roots.withColumnRenamed("id", "line_key"), "line_key", "left")
    leading = roots.select(F.col("id").alias("lead"), F.col("root").alias("lead_root"))
    entries = entries.join(leading, "lead", "left").withColumn("root", F.coalesce("root", "line_key"))
    entries = entries.withColumn("lead_root", F.coalesce("lead_root", "lead")).drop("lead")
    entries = stored(entries, "open-bands")
    outside = entries.where("root <> lead_root")
    others = entries.join(outside.select("band").distinct(), "band", "left_semi")
    pairs = _possible(outside, others, outlines, "a_root <> b_root", percent)
    return pairs.select(F.col("a_line_key").alias("a"), F.col("b_line_key").alias("b"))


def _shingles(line: str) -> Column:
    """Hashes of a line's distinct shingles. In UTF-32 each is a slice of bytes, found without a search."""
    code = F.encode(F.concat(F.lit(_BEFORE), line), "UTF-32")
    starts = lambda text: F.sequence(F.lit(1), F.octet_length(text), F.lit(4))
    hashes = lambda text: F.transform(starts(text), lambda at: F.xxhash64(F.substring(text, at, F.lit(32))))
    return F.flatten(F.transform(F.array(code), lambda text: F.array_distinct(hashes(text))))  # encoded once


def _alike(line: str, other: str, percent: int) -> Column:
    """Whether two lines are similar; the lambda has each one's shingles made once."""
    sets = F.struct(_shingles(line).alias("a"), _shingles(other).alias("b"))
    common = lambda s: F.size(F.array_intersect(s["a"], s["b"]))
    return F.exists(F.array(sets), lambda s: common(s) * (100 + percent) >= (F.size(s["a"]) + F.size(s["b"])) * percent)


def _thinned(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most lines without one of the keys before they are shuffled for a join.

    What is broadcast are leading bits of the keys, so it has a fixed bound.
    """
    slot: Column = F.shiftrightunsigned("line_key", 64 - _SLOTS)
    return lines.join(F.broadcast(keys.select(slot.alias("slot")).distinct()), slot == F.col("slot"), "left_semi")


def _surplus(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Per document, the sorted numbers of its lines that another line stands for."""
    grouped = lines.select("doc_id", "text_key", "line_no", "line_key").join(groups, "line_key").drop("line_key")
    grouped = stored(grouped, "grouped-lines")
    place = F.struct("doc_id", "line_no")
    kept = grouped.groupBy("group").agg(F.min(place).alias("kept"))
    surplus = grouped.join(kept, "group").where(~F.col("kept").eqNullSafe(place))
    return surplus.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line_no")).alias("surplus"))


def _without(documents: DataFrame, surplus: DataFrame) -> DataFrame:
    """Cut lines out of the texts: what stays are the slices between them."""
    id_, key, gone, lines = free_names(documents, "_id", "_key", "_surplus", "_lines")
    surplus = surplus.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key), F.col("surplus").alias(gone))
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(key))
    joined = documents.join(surplus, same, "left").withColumn(lines, F.split("text", "\n"))
    total = F.coalesce(F.size(lines), F.lit(0))
    slices = F.zip_with(
        F.concat(F.array(F.lit(-1)), gone),
        F.concat(gone, F.array(F.size(lines))),
        lambda before, after: F.slice(lines, before + 2, after - before - 1),
    )
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(F.flatten(slices), "\n"))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns),
        F.when(F.col("text").isNull(), 0).otherwise(total).cast("bigint").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias("n_removed"),
    )
