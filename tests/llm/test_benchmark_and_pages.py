"""Decontamination against brute force, and main text from made-up pages."""

import re

from fleetcost.llm import decontamination
from fleetcost.llm.decontamination import find_benchmark_text, without_benchmark_text
from fleetcost.llm.main_text import extract_main_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_text(spark, documents, no_documents, texts, monkeypatch):
    words = {k: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for k, t in texts.items()}
    items = {"a": " ".join(words[4][50:80]), "b": " -- ".join(words[20][:5]).upper().replace("É", "é"), "c": "?!", "d": None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    hit = {k: set() for k in texts}
    for windows in ([words[4][i : i + 13] for i in range(50, 68)], [words[20][:5]]):
        for window in windows:
            for k, own in words.items():
                for i in range(len(own) - len(window) + 1):
                    if own[i : i + len(window)] == window:
                        hit[k] |= set(range(i, i + len(window)))
    for at_once in (5_000_000, 1):  # in one broadcast, and in parts
        monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
        found = {r["doc_id"]: r for r in find_benchmark_text(documents, benchmark).collect()}
        assert {k: (r["words"], r["n_hit"]) for k, r in found.items()} == {k: (len(words[k]), len(hit[k])) for k in texts}
        assert found[5]["items"] == ["a"] and found[20]["items"] == ["b"] and found[7]["items"] == []
    clean = without_benchmark_text(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {k for k in texts if not hit[k] or 20 * len(hit[k]) < len(words[k])}
    assert find_benchmark_text(no_documents, benchmark).count() == 0
    assert find_benchmark_text(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


PAGE = """<!doctype html><head><title>no</title><script>if (a<b) "</p>"</script><body><nav><a>Menu</a></nav>
<div class="post-{n}"><h1>A &amp; B</h1><p>Some <b>bo</b>ld text{more}<br>next line<p>last
<div class="comments"><p>{noise}</p></div><form>Sign up</form></div><div id="sidebar-2">Side</div><footer>&copy; Us</footer>"""


def test_main_text(spark):
    pages = [(k, "https://site.example/p", PAGE.format(n=k, more=" and more" * 20, noise="Nice! " * 9)) for k in range(5)]
    pages.append((5, "https://site.example/short", PAGE.format(n=5, more="", noise="") + "<div>" + "Elsewhere on this site. " * 50))
    pages += [(6, None, None), (7, "no url", ""), (8, "http://other.example", "plain words"), (8, "http://other.example", "plain words")]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    found = {r["page_id"]: r["text"] for r in rows}
    assert len(rows) == 10 and found[5] == "A & B Some bold text next line last"
    assert found[0] == f"A & B Some bold text{' and more' * 20} next line last"
    assert (found[6], found[7], found[8]) == ("", "", "plain words")
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_text_around_an_inner_container(spark):
    inner = "<div class=entry-content><p>" + "The long part. " * 30 + "</p></div>"
    table = "<table><tr><td>" + "Cell text. " * 40 + "</td></tr></table>"
    bodies = [
        f"<article><h1>Title</h1><p>Opening words.</p>{inner}<p>Closing words.</p></article>",
        f"<div class=post><h1>Title</h1><p>Opening words.</p>{inner}<p>Closing words.</p></div>",
        f"<div><div class=post><h1>Title</h1><div><p>Opening words.</p></div>{table}<p>Closing words.</p></div></div><div><a>Home</a></div>",
    ]
    pages = [(k, f"https://site{k}.example/", f"<body><nav>Menu</nav>{body}<footer>Us</footer></body>") for k, body in enumerate(bodies)]
    for row in extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect():
        assert row["text"].startswith("Title Opening words. ") and row["text"].endswith(". Closing words.")


def test_article_in_an_element_with_a_misleading_class(spark):
    article = "<h1>Title</h1><p>" + "A sentence of it. " * 20 + "</p><div class='share-buttons'>Share</div>"
    classes = ["content with-sidebar", "no-sidebar", "post share-enabled", "search-result widget"]
    pages = [(k, f"https://site{k}.example/", f"<div class='{c}'>{article}</div><div class=menu>Menu</div>") for k, c in enumerate(classes)]
    pages.append((9, "https://site9.example/", f"<article class='promo'>{article}</article><div class=comments>{'<p>Nice!' * 200}</div>"))
    for row in extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect():
        assert row["text"] == "Title " + " ".join(["A sentence of it."] * 20)


def test_side_matter_named_by_the_last_part_of_a_class(spark):
    names = ["post-comments", "user-comments", "site-footer", "main-menu", "google-ad", "left_sidebar"]
    side = "".join(f"<div class='{name}'><p>Words of {name}.</p></div>" for name in names)
    html = f"<body><div class='layout content-with-sidebar'><h1>Title</h1><p>{'A sentence of it. ' * 20}</p>{side}</div></body>"
    pages = spark.createDataFrame([(1, "https://site.example/", html, "own", "own")], "page_id int, url string, html string, _path string, _host string")
    row = extract_main_text(pages).first()
    assert row["text"] == "Title " + " ".join(["A sentence of it."] * 20) and row["_path"] == row["_host"] == "own"
