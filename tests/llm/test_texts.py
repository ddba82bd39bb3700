"""Decontamination, licences, extraction, toxicity, packing and archives on rows made up for the tests."""

import hashlib
import os
import zlib

import numpy as np

from cauce.llm import toxicity
from cauce.llm.decontamination import benchmark_matches
from cauce.llm.html_text import extract_main_text
from cauce.llm.licenses import scan_licenses
from cauce.llm.packing import pack_documents
from cauce.llm.web_archive import archive_pages, merge_runs


def test_benchmark_matches(spark):
    item = "one two three four five six seven"
    docs = [(1, f"X {item.upper()}, y"), (2, "one two three five four"), (3, None), (4, ""), (5, "Tiny item! " + "w " * 60), (6, "two three four five six one two three four five")]
    items = [(10, item), (2, "tiny item"), (3, None), (4, "..."), (11, item)]
    got = {
        r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
        for r in benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), width=5).collect()
    }
    assert got == {
        1: (9, 7, ["10", "11"], True), 2: (5, 0, [], False), 3: (0, 0, [], False), 4: (0, 0, [], False), 5: (62, 2, ["2"], False), 6: (10, 10, ["10", "11"], True),
    }


def test_licenses(spark):
    docs = [
        (1, "Released under the MIT License. Also under the MIT license"), (2, None), (3, "CC-BY-NC and Apache License, Version 2.0"),
        (4, "Licensed under the GNU General Public License, version 3."), (5, "the license of the general public"),
    ]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].score) == (10, 2, 1, 6, "mit", 1.0)
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)
    assert got[3].base_labels == "apache-2,cc-by-nc"
    assert (got[4].base_labels, got[4].labels) == ("", "gpl-3")
    assert got[5].labels == ""


def test_repeated_rows_stay(spark):
    text = "Released under the MIT License. Also under the MIT license"
    docs = spark.createDataFrame([(1, text), (1, text), (1, text), (1, "other"), (None, text), (None, text), (2, None), (2, None)], "doc_id long, text string")
    found = scan_licenses(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base) for r in found) == [(0, 10, 2)] * 2 + [(1, 1, 0)] + [(1, 10, 2)] * 3 + [(2, 0, 0)] * 2
    items = spark.createDataFrame([(5, "under the mit license")], "item_id long, text string")
    found = benchmark_matches(docs, items, width=4).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == [(0, 10, 8)] * 2 + [(1, 1, 0)] + [(1, 10, 8)] * 3 + [(2, 0, 0)] * 2


def test_related_licenses(spark):
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        work.format(""): "cc-by", work.format("-NonCommercial"): "cc-by-nc", work.format("-ShareAlike"): "",
        work.format("") + " " + work.format("-NonCommercial"): "cc-by,cc-by-nc",
        "Licensed under the GNU General Public License, version 2": "", "Licensed under the GNU General Public License, version 2. Section 3": "",
        "Licensed under the GNU General Public License, version 3": "gpl-3", "Licensed under the Apache License, Version 2.0": "apache-2",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_main_text(spark):
    page = "<html><title>t</title><nav><li>menu</li></nav><div class='ad'>buy</div><article><h1>A &amp; B</h1><p>one\n <b>two</b><br>three</p></article><div id=comments><p>hi</p></div><footer>end</footer>"
    plain = "<body><div class=menu>x</div><div class=content><p>Only text</p><script>var a='</p>';</script></div></body>"
    rows = [(1, "http://a.example/x", page), (2, "http://a.example/y", page.replace("one", "1")), (3, None, plain), (4, "http://b.example", None), (5, "http://a.example/z", plain)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\n\none two three", 2: "A & B\n\n1 two three", 3: "Only text", 4: "", 5: "Only text"}


def test_names_do_not_hide_the_article(spark):
    pages = {
        "<body class='has-sidebar'><p>the text</p></body>": "the text",
        "<body class=sidebar><article class='post comments'><p>the text</p></article></body>": "the text",
        "<body><div class='content-with-sidebar'><p>the text</p></div></body>": "the text",
        "<body><div id=menu><p>the text of the wrapper</p><div class=social>x</div></div></body>": "the text of the wrapper",
        "<body><form><p>the text</p></form></body>": "the text",
        "<body><hr class=social><p>the text</p></body>": "the text",
        "<body><div><p class=notice>x<p>the text</div></body>": "the text",
        "<body><ul><li class=promo>x<li>the text</ul><p>and more</body>": "the text\n\nand more",
        "<body><ul><li class=promo><ul><li>x</ul>y</ul><p>the text</body>": "the text",
        "<body><div class='box ad'>x</div><p>the text</p></body>": "the text",
    }
    rows = spark.createDataFrame([(i, None, page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert [got[i] for i in range(len(pages))] == list(pages.values())


def extracted(spark, pages):
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(rows).orderBy("page_id").collect()]


def test_template_in_plain_elements(spark):
    """Menu and copyright line are told from short articles only by being the same on the host's pages."""
    articles = [["Rain on Monday", "It was wet."], ["A cat", "It slept all day.", "All rights of cats are kept."], ["Soup", "Add salt."], ["Trains", "They run late.", "All rights of cats are kept."], ["Tea", "Boil water first."]]
    frame = "<body><div id=top>Home <a>News</a> <a>Sport</a> <a>Weather</a> <a>Contact us</a></div><div id=c>{}</div><div id=bottom>(c) 202{} The Daily Example</div></body>"
    pages = [frame.format("".join(f"<p>{p}</p>" for p in a), i) for i, a in enumerate(articles)]
    assert extracted(spark, pages) == ["\n\n".join(a) for a in articles]
    shared = [[*a[:2], "First printed in the Daily Example."] for a in articles]
    long = [[a[0], a[1] * 5, a[2]] for a in shared]
    assert extracted(spark, [frame.format("".join(f"<p>{p}</p>" for p in a), i) for i, a in enumerate(long)]) == ["\n\n".join(a) for a in long]


def test_copies_of_one_page_keep_their_text(spark):
    assert extracted(spark, ["<body><div><p>the text</p></div></body>"] * 4) == ["the text"] * 4


def test_parts_of_names_tell_what_is_not_the_article(spark):
    others = ["cookie-banner", "site-header", "comment-list", "share-buttons", "ad-slot", "relatedPosts"]
    for i, name in enumerate(others):
        page = f"<body><div class={name}>x y</div><div class='post-header no-comments'>Title</div><p>the text of the page</p></body>"
        others[i] = (f"http://{i}.example", page)
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(others)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(rows).collect()} == {"Title\n\nthe text of the page"}


def test_main_text_of_an_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def labelled(spark, rows):
    """Documents and their labels as two tables."""
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.drop("toxic"), table.drop("text")


def test_toxicity_learns_misspellings(spark):
    rng = np.random.default_rng(1)
    calm = [" ".join(rng.choice(["river", "stone", "green", "walk", "paper", "light"], 30)) for _ in range(120)]
    # "grumblefuzz" stands for an insult.
    rows = [(i, t + (" grumblefuzz" if i % 3 == 0 else ""), int(i % 3 == 0)) for i, t in enumerate(calm)]
    model = toxicity.fit_toxicity(*labelled(spark, rows))
    probe = spark.createDataFrame([(1, calm[0] + " Grumblefuzzz!"), (2, calm[1]), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(probe, model).collect()}
    assert score[1] > 0.5 > score[2] and score[3] == score[4] and 0 <= score[3] <= 1
    assert toxicity.score_toxicity(probe, toxicity.fit_toxicity(*labelled(spark, []))).first().score == 0.5


def test_toxicity_learns_from_different_texts(spark):
    """Copies of one text do not fill the training sample."""
    rng = np.random.default_rng(2)
    calm = [" ".join(rng.choice(["river", "stone", "green", "walk", "paper", "light"], 30)) for _ in range(60)]
    # "grumblefuzz" stands for an insult.
    rows = [(i + 60 * k, t + (" grumblefuzz" if i % 3 == 0 else ""), int(i % 3 == 0)) for i, t in enumerate(calm) for k in range(60)]
    model = toxicity.fit_toxicity(*labelled(spark, rows), most=60)
    probe = spark.createDataFrame([(1, calm[0] + " grumblefuzz"), (2, calm[1])], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(probe, model).collect()}
    assert score[1] > 0.5 > score[2]


def test_packing(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "Hello  world\n\n", "a b c " * 50, " x", "one\ntwo three", "é<|endoftext|> z\xa0y", "same", "same"]
    got = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, capacity=16, with_ids=True).collect()
    encode = Tokenizer.from_file(path).encode
    for i, text in enumerate(texts):
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(bytes(r.ids) for r in pieces) == ids.tobytes()
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == 16 for r in pieces[1:]) and all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in pieces)
    for sequence in {r.sequence_id for r in got}:
        own = sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 16


def test_archives(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://b.example/x y", long), (2, None, None), (3, "http://a.example/", long), (4, "http://a.example/\n", "WARC/1.1\r\n\r\nsmall"), (5, "http://[", "small"), (6, "http://a.example", long)]
    got = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"), records=2).collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in got} == {
        1: ("revisit", 6), 2: ("response", None), 3: ("revisit", 6), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    for r in got:
        payload = (rows[r.page_id - 1][2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert [(r.url_key, r.captured, r.page_id) for r in got] == sorted((r.url_key, r.captured, r.page_id) for r in got)


def test_merge_runs():
    rng = np.random.default_rng(0)
    for k in range(8):
        runs = [sorted(rng.integers(0, 9, rng.integers(0, 7)).tolist()) for _ in range(k)]
        assert list(merge_runs(runs, lambda x: x)) == sorted(sum(runs, []))
