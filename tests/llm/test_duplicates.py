"""Line, passage and document deduplication against brute force."""

import random
import re
from itertools import combinations

from fleetcost.llm import line_dedup, similarity_join
from fleetcost.llm.components import components
from fleetcost.llm.line_dedup import drop_similar_lines
from fleetcost.llm.repeated_passages import remove_repeats
from fleetcost.llm.similarity_join import link_similar, one_of_each_group

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups_of(sets, percent):
    """The smallest key that each key reaches through similar sets."""
    root = {k: k for k in sets}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in sets}


def test_similar_documents(documents, texts):
    for size, percent in ((3, 90), (5, 80)):
        sets = {}
        for k, text in texts.items():
            words = WORD.findall(lower(text))
            sets[k] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
        expected, found = groups_of(sets, percent), link_similar(documents, size, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), expected[k]) for k in texts}
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k in texts if expected[k] == k}


def test_shingles_are_stored_only_for_pairs_that_can_be_similar(spark, monkeypatch):
    """Two texts meet on rare words that they share, but most of their words differ."""
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    shared, first, second = words("s", 40), words("a", 60), words("b", 60)
    texts = [shared + first, shared + second]
    texts += [common + words(f"{name}x", 60) for name, common in (("p", first), ("q", first), ("r", second), ("t", second))]
    rows, stored = {}, similarity_join.stored

    def counted(df, name):
        result = stored(df, name)
        rows[name] = rows.get(name, 0) + result.count()
        return result

    monkeypatch.setattr(similarity_join, "stored", counted)
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    assert all(r["component_id"] == r["doc_id"] for r in link_similar(documents).collect())
    assert rows["compared-parts"] == 2 and rows["compared-grams"] == 0


def test_repeated_passages(documents, texts):
    seen, expected = {}, {}
    for k in sorted(texts):
        words = WORD.findall(texts[k] or "")
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), k) < k:
                gone |= set(range(i, i + 50))
        expected[k] = len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]
    found = {r["doc_id"]: r for r in remove_repeats(documents).collect()}
    assert {k: (r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) for k, r in found.items()} == expected
    assert found[1]["text"] == texts[1] and found[7]["text"] is None and found[2]["n_removed"] == 300


def test_similar_lines(documents, texts):
    found = {r["doc_id"]: r for r in drop_similar_lines(documents).collect()}
    assert set(found) == set(texts)
    assert found[1]["text"] == texts[1] and found[2]["text"] == "" and found[2]["n_removed"] == 25
    assert found[3]["n_removed"] >= 24  # one line differs in a word
    assert found[7]["text"] is None and found[17]["text"] == "\n\n"
    assert all(r["text"] == texts[k] for k, r in found.items() if not r["n_removed"])


def test_lines_that_only_begin_alike(spark):
    """Addresses, identifiers and unspaced text, all made up for the test."""
    rng = random.Random(5)
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    lines = [f"https://site.example/{some('abcdefghij0123456789', 30)}" for _ in range(40)]
    lines += [f"2024-01-{some('0123456789', 12)}" for _ in range(20)] + ["Andththwhes.", "Andththwhwh."]
    lines += ["人工智能技术发展" + some("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏", 60) for _ in range(20)]
    copies = [lines[0] + "/", "“" + lines[-1]]
    documents = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(copies))], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in drop_similar_lines(documents).collect()}
    assert found[1]["n_removed"] == 0 and found[1]["text"] == "\n".join(lines)
    assert found[2]["n_removed"] == 1


def test_near_copies_among_lines_of_one_template(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstu", k=6))
    template = " ".join(word() for _ in range(30))
    lines = [f"{template} {' '.join(word() for _ in range(8))}" for _ in range(300)]
    documents = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(f"{line}!" for line in lines))], "doc_id bigint, text string")
    found = {r["doc_id"]: r["n_removed"] for r in drop_similar_lines(documents).collect()}
    assert found == {1: 0, 2: 300}


def test_a_large_group_of_near_copies_is_not_paired_throughout(spark, monkeypatch):
    """Copies of a made-up line, each with up to eight words of its own: many are similar to some others only."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstu", k=6))
    text = [word() for _ in range(60)]
    lines = []
    for k in range(400):
        changed = set(rng.sample(range(60), k % 9))
        lines.append(" ".join(word() if n in changed else w for n, w in enumerate(text)))
    lines = list(dict.fromkeys(lines))
    pairs, stored = [], line_dedup.stored

    def counted(df, name):
        result = stored(df, name)
        if name == "line-pairs":
            pairs.append(result.count())
        return result

    monkeypatch.setattr(line_dedup, "stored", counted)
    documents = spark.createDataFrame([(1, "\n".join(lines))], "doc_id bigint, text string")
    removed = drop_similar_lines(documents).first()["n_removed"]
    padded = ["\n" * 7 + line for line in lines]
    groups = groups_of({k: {line[n : n + 8] for n in range(len(line))} for k, line in enumerate(padded)}, 80)
    assert removed == len(lines) - len(set(groups.values()))
    assert sum(pairs) < 2 * len(lines)


def test_lines_that_share_many_bands_meet_once(spark, monkeypatch):
    """Made-up lines of 40 words, each with one near copy: a pair shares most of its bands."""
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstu", k=6))
    lines = [" ".join(word() for _ in range(40)) for _ in range(50)]
    rows, stored = {}, line_dedup.stored

    def counted(df, name):
        result = stored(df, name)
        rows[name] = result.count()
        return result

    monkeypatch.setattr(line_dedup, "stored", counted)
    documents = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(f"\t {line}!" for line in lines))], "doc_id bigint, text string")
    found = {r["doc_id"]: r["n_removed"] for r in drop_similar_lines(documents).collect()}
    assert found == {1: 0, 2: 50} and rows["shared-bands"] == 100


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    for operator in (drop_similar_lines, remove_repeats, link_similar):
        assert operator(odd_documents).count() == 6
        assert operator(no_documents).count() == 0
    assert one_of_each_group(no_documents).count() == 0
    left = [(r["doc_id"], r["text"]) for r in one_of_each_group(odd_documents).collect()]
    assert len(left) == len(set(left)) and (2, odd_documents.first()["text"]) not in left


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100, 160)] + [(7, 7), (5, 3)], "a bigint, b bigint")
    assert {r["id"]: r["root"] for r in components(links).collect()} == {3: 3, 5: 3} | {k: 100 for k in range(100, 161)}


def test_components_run_no_query_beside_their_writes(spark, monkeypatch):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)], "a bigint, b bigint")

    def unexpected(*_):
        raise AssertionError("a query of its own")

    with monkeypatch.context() as patched:
        for action in ("first", "head", "count", "collect"):
            patched.setattr(type(links), action, unexpected)
        found = components(links)
    assert {r["root"] for r in found.collect()} == {0} and found.count() == 21


def test_lines_that_meet_only_one_other_need_no_bitmap(spark, monkeypatch):
    """Made-up lines, each with one near copy."""
    rng = random.Random(17)
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstu", k=6))
    lines = [" ".join(word() for _ in range(30)) for _ in range(20)]
    rows, stored = {}, line_dedup.stored

    def counted(df, name):
        result = stored(df, name)
        rows[name] = result.count()
        return result

    monkeypatch.setattr(line_dedup, "stored", counted)
    documents = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(f"{line}!" for line in lines))], "doc_id bigint, text string")
    found = {r["doc_id"]: r["n_removed"] for r in drop_similar_lines(documents).collect()}
    assert found == {1: 0, 2: 20} and rows["compared-lines"] == 40 and rows["line-outlines"] == 0
