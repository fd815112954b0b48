"""Packing and token shards against the tokenizer itself."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetcost.llm.keyed_hash import PerfectHash
from fleetcost.llm.packing import pack_documents
from fleetcost.llm.token_files import documents_by_key, read_shards, write_shards
from fleetcost.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def ids(texts):
    full = Tokenizer.from_file(tokenizer_file())
    return {k: full.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}


def test_packing_is_a_gapless_round_trip(documents, ids):
    packed = pack_documents(documents, capacity=512, keep_ids=True).toPandas()
    found, sequences = defaultdict(list), defaultdict(list)
    for row in packed.sort_values(["doc_id", "piece"]).itertuples():
        assert row.start == len(found[row.doc_id]) and row.ids_crc32 == zlib.crc32(row.ids)
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id].append((row.offset, row.length))
    assert found == {k: v + [1] for k, v in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.02 * packed["length"].sum() / 512 + 1


def test_shards_hold_every_document_and_find_it_by_key(documents, ids):
    manifest = write_shards(documents)
    rows = read_shards(manifest).toPandas().sort_values("doc_id")
    assert rows["doc_id"].tolist() == sorted(ids)
    assert rows["n_tokens"].tolist() == [len(ids[k]) + 1 for k in sorted(ids)]
    assert rows["start"].tolist() == (rows["n_tokens"].cumsum() - rows["n_tokens"]).tolist()
    found = documents_by_key(manifest, [3, 14, 999_999, -1])
    assert {k: v.tolist() for k, v in found.items()} == {k: ids[k] + [2] for k in (3, 14)}


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    assert read_shards(write_shards(odd_documents)).count() == pack_documents(odd_documents).count() == 6
    assert read_shards(write_shards(no_documents)).count() == pack_documents(no_documents).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 5000, dtype=np.uint64))
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(len(keys)))
