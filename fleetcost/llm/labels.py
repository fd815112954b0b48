"""Labelled documents for training classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of each label a classifier is trained on at most.
ROWS_PER_LABEL = 2_000


def held_out(doc_id: str) -> Column:
    """One document in five, by a checksum of its id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = ROWS_PER_LABEL) -> pd.DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``rows`` documents of each label.

    They are picked by a hash of their id, so a rerun trains on the same ones.
    """
    order = F.xxhash64("doc_id", F.lit(5))
    chosen = None
    for label in (0, 1):
        part = labels.where(F.col("label") == label).select("doc_id", "label").orderBy(order).limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    known = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return known.join(F.broadcast(chosen), "doc_id").orderBy(order, "text").select("text", "label").toPandas()
