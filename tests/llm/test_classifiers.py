"""Classifiers and learned rules on held-out rows of made-up, labelled texts."""

import random

import numpy as np
import pandas as pd
import pytest

from fleetcost.llm import quality_classifier, toxicity
from fleetcost.llm.quality_rules import COUNTS, grow_rules, learn_rules, passes, text_statistics


@pytest.fixture(scope="module")
def labelled():
    """Invented words; toxic texts hold an invented insult with varying endings, bad ones marks."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["ba", "lo", "ne", "ti", "ru", "sa", "me"], k=rng.randint(1, 4)))
    rows = []
    for k in range(900):
        words = [word() for _ in range(rng.randint(30, 120))]
        toxic, bad = k % 3 == 0, k % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = "grukz" + word()
        rows.append((k, " ".join(w + "$$$" if bad else w for w in words), int(not bad), int(toxic)))
    return pd.DataFrame(rows, columns=["doc_id", "text", "quality", "toxic"])


def accuracy(frame, scores, label, limit):
    scores = {r["doc_id"]: r["score"] for r in scores.collect()}
    return np.mean([(scores[k] >= limit) == bool(v) for k, v in zip(frame["doc_id"], frame[label])])


def test_unseen_insults_are_found(spark, labelled):
    known, new = labelled[:600], labelled[600:]
    weights = toxicity.train(known["text"], known["toxic"].to_numpy(float))
    assert accuracy(new, toxicity.score_toxicity(spark.createDataFrame(new), weights), "toxic", 0.5) > 0.97


def test_quality_by_compression(spark, labelled):
    known, new = labelled[:600], labelled[600:]
    model = quality_classifier.train([t.encode() for t in known["text"]], known["quality"].to_numpy(float))
    assert accuracy(new, quality_classifier.score_quality(spark.createDataFrame(new), model), "quality", 0.3) > 0.97


def test_dictionaries_reach_into_all_of_a_long_text():
    long = b"".join(b"%07d " % k for k in range(1_000_000))
    content = quality_classifier._dictionary([long, b"short", b""])
    tenths = {int(part) // 100_000 for part in content.split() if len(part) == 7}
    assert b"\nshort\n" in content and tenths == set(range(10)) and len(content) < quality_classifier._DICTIONARY


def test_rules_separate_unseen_texts(spark, labelled):
    frame = spark.createDataFrame(labelled)
    rules = learn_rules(text_statistics(frame.where("doc_id < 600")), frame)
    verdicts = text_statistics(frame.where("doc_id >= 600")).select("doc_id", passes(rules).alias("kept")).collect()
    assert len(rules) >= 1 and all(r["kept"] == (r["doc_id"] % 4 != 0) for r in verdicts)


def test_statistics(spark):
    text = "a b c a b c\nÉé $#\n\na b c a b c\n x"
    rows = text_statistics(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in rows} == {1: (15, 17, 2, 1, 12), 2: (0,) * 5, 3: (0,) * 5}


def test_without_labels_everything_passes(spark, documents, no_documents, texts):
    none = toxicity.train([], np.zeros(0))
    assert toxicity.score_toxicity(documents, none).count() == len(texts)
    model = quality_classifier.train([], np.zeros(0))
    scored = quality_classifier.score_quality(documents, model)
    assert scored.columns.count("score") == 1 and scored.where("score < 0.3").count() == 0
    assert quality_classifier.score_quality(no_documents, model).count() == text_statistics(no_documents).count() == 0
    rules = grow_rules(text_statistics(documents).toPandas(), np.zeros(len(texts), bool))
    assert rules == [] and text_statistics(documents).where(passes(rules)).count() == len(texts)
