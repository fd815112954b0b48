"""Spelling variants against edit distances of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from fleetcost.llm import spelling_variants
from fleetcost.llm.spelling_variants import group_spelling_variants

COLUMNS = "doc_id bigint, text string, word string, n bigint, block int"


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1 :] or (len(a) == len(b) and a[k + 1 :] == b[k + 1 :]))


def plain_variants(texts, shortest, least, ratio):
    lower = lambda w: re.sub("[A-Z]", lambda c: c[0].lower(), w)
    n = Counter(lower(w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: k for w, k in n.items() if len(w) >= shortest and k >= least}
    near = {w: [o for o in n if one_edit_apart(w, o)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def made_up_texts(letters, seed):
    """Invented words with misspellings of misspellings, each less frequent than the one before."""
    rng = random.Random(seed)
    words = []
    for _ in range(60):
        word = "commonstart" * (rng.random() < 0.4) + "".join(rng.choices(letters, k=rng.randint(1, 12))) + "ending" * (rng.random() < 0.3)
        for count in (260, 25, 2):
            words += [word] * count
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", rng.choice(letters), rng.choice(letters) + word[k]]) + word[k + 1 :] or "a"
    rng.shuffle(words)
    return [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)]


@pytest.mark.parametrize("letters, shortest, ratio, block", [("ab", 1, 2, 40), ("abcÉéz", 7, 10, 15), ("abcdefghijklmnopqrstuvwxyz", 4, 10, 20_000)])
def test_equals_all_pairs(spark, monkeypatch, letters, shortest, ratio, block):
    monkeypatch.setattr(spelling_variants, "_BLOCK", block)
    monkeypatch.setattr(spelling_variants, "_AT_ONCE", 7 if block < 100 else 4000)
    texts = made_up_texts(letters, 4) + [None, "", " \n", "Straße STRASSE strasse", "a1b-c_d漢字", "x" * 30_000 + " y" * 9, "x" * 29_999, "X" * 30_000, "X" * 29_999]
    texts += texts[:1]
    documents = spark.createDataFrame([(k % 5, t, "own", 1, 1) for k, t in enumerate(texts)], COLUMNS)
    found = [tuple(r) for r in group_spelling_variants(documents, shortest, 2, ratio).collect()]
    expected = plain_variants(texts, shortest, 2, ratio)
    assert len(found) == len(expected) and set(found) == expected
    assert any(r[1] != r[2] for r in found if r[1])


def test_no_words(spark):
    assert group_spelling_variants(spark.createDataFrame([], COLUMNS)).count() == 0
