"""Token alignment and quality rules against direct computation over rows made up for the tests."""

import json
import math
import os
from collections import Counter

import pyarrow as pa
import pytest

from cauce.llm.alignment import align_tokens
from cauce.llm.arrays import text_bytes, word_spans
from cauce.llm.quality import TokenTable, judge_quality, measure
from cauce.llm.recompression import word_names
from cauce.llm.word_tokens import Vocabulary, WordTokens, tokenizer_file, word_tokens

TEXTS = [
    None, "", " ", "\n", "x", "Hello  world\n\n", "The river runs\nunder the old bridge.", "a\tb \r\n c", "é日本 語 😀\nü", "<|endoftext|> and </s>",
    "a ▁ b", "The river runs\nunder the old bridge.", "one two three " * 400, "naïve façade " * 3, "\nfirst", "last\n", " x  y", "　 z\xa0w",
]


def vocabularies():
    """The token lists of both files and their encoders, read here in the plainest way."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    full.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = {i: bytes(letters[c] for c in token) for token, i in json.load(file)["model"]["vocab"].items() if all(c in letters for c in token)}
    model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i):
        text = model.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if model.is_byte(i) else text.replace("▁", " ").encode()

    return lambda t: [(i, first[i]) for i in full.encode(t, add_special_tokens=False).ids], lambda t: [(i, piece(i)) for i in model.encode(t)]


def aligned(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    encode_a, encode_b = vocabularies()
    groups = []
    for text in texts:
        a, b = (encode_a(" " + text), encode_b(text)) if text else ([], [])
        if any(b"".join(t for _, t in x) != (" " + (text or "")).encode() for x in (a, b)):
            a, b = [], []
        own, left, right = [], [], []
        a, b = iter(a), iter(b)
        for i, token in a:
            left, size = [i], len(token)
            right, other = [], 0
            while size != other or not right:
                if other < size:
                    i, token = next(b)
                    right.append(i)
                    other += len(token)
                else:
                    i, token = next(a)
                    left.append(i)
                    size += len(token)
            own.append((left, right))
        groups.append(own)
    count = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return [
        (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own), sum(count[a[-1], b[-1]] == highest[b[-1]] for a, b in own),
            sum(count[a[-1], b[-1]] for a, b in own), ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own),
        )
        for own in groups
    ]


@pytest.mark.parametrize("frequent", [1 << 16, 3])
def test_alignment(spark, monkeypatch, frequent):
    """Also with most irregular pairs counted by the join."""
    monkeypatch.setattr("cauce.llm.alignment.FREQUENT", frequent)
    monkeypatch.setattr("cauce.llm.alignment.FEW", 0 if frequent == 3 else 1000)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r["groups"]) for r in align_tokens(rows).collect()}
    assert [got[i] for i in range(len(TEXTS))] == aligned(TEXTS)
    assert align_tokens(rows.where("false")).count() == 0


def counted(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text."""
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    seen, same = set(), 0
    for line in text.split("\n"):
        if line.encode().split():
            same += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), same, len(covered)


def test_quality_counts(spark):
    texts = [*TEXTS, "a\nb\na\n\n\na \nb", "1 2 3 4 5 6 7 8 9 " * 2, "x " * 9 + "y", "#*$%&|<> é\x1f"]
    rows = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int")
    got = {r.doc_id: r for r in judge_quality(rows).collect()}
    for i, text in enumerate(texts):
        found, want = got[i], counted(text)
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == want
        assert found.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert found.kept is False or not found.base_failed
    assert judge_quality(rows.where("false")).count() == 0
    assert judge_quality(rows.select("doc_id", "text")).count() == len(texts)


def measured(texts):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["rest", "text"])
    return [row for half in (batch.slice(0, 9), batch.slice(9)) for out in measure(*files)(iter([half])) for row in out.to_pylist()]


@pytest.mark.parametrize("remembered", [1_000_000, 3])
def test_quality_token_figures(monkeypatch, remembered):
    """Figures from words' tokens equal those of the whole texts' tokens, also when words are forgotten between batches."""
    monkeypatch.setattr("cauce.llm.quality.REMEMBERED", remembered)
    monkeypatch.setattr("cauce.llm.quality.TOGETHER", 2)
    encode_a, encode_b = vocabularies()
    texts = [*TEXTS, "one\ntwo three\none two", "▁ _ ▁a\n▁"]
    for text, got in zip(texts, measured(texts), strict=True):
        plain = (text or "").replace("▁", "_")
        a, b = (encode_a(" " + plain), encode_b(plain)) if plain else ([], [])
        assert got["n_tokens"] == len(b)
        figures = [got[c] for c in ("chars_per_token", "chars_per_piece", "byte_share", "entropy")]
        if not b:
            assert figures == [None] * 4
            continue
        single = sum(3 <= i < 259 and bool(token.strip()) for i, token in b)
        entropy = -sum(n / len(b) * math.log2(n / len(b)) for n in Counter(i for i, _ in b).values())
        assert figures == pytest.approx([len(plain) / len(a), len(plain) / len(b), single / len(b), entropy])


def test_quality_encodes_new_words_together(monkeypatch):
    """A thousand new words take few calls of each encoder."""
    calls = Counter()

    def counting(name, encode):
        def counted_call(texts):
            calls[name] += 1 if isinstance(texts, str) else len(texts)
            return encode(texts)

        return counted_call

    for i, v in enumerate(word_tokens(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).vocabularies):
        monkeypatch.setattr(v, "many", counting(i, v.many))
        monkeypatch.setattr(v, "encode", counting(i, v.encode))
    measured([" ".join(f"new{i}word" for i in range(500)), "\n".join(f"other{i}word" for i in range(500))])
    assert 0 < calls[0] <= 50 and 0 < calls[1] <= 50


def test_quality_unspelled_words():
    """Only texts with a word that its tokens do not spell go without tokens."""

    def letters(dropped):
        def encode(text):
            return [b for b in (" " + text).encode() if b not in dropped]

        return Vocabulary([bytes([i]) for i in range(256)], encode, lambda texts: [encode(t) for t in texts], by_word=True)

    texts = ["ab c\nd", "ab c! d", "", "c\nab", "a  !", "a  b"]
    data, offsets = text_bytes(pa.array(texts))
    starts, ends, rows = word_spans(data, offsets)
    table = TokenTable(WordTokens(letters(b""), letters(b"!")))
    for _ in range(2):
        count, ids, row = table.of_rows(texts, data, offsets, starts, ends, rows, word_names(data, starts, ends))
        assert count.tolist() == [7, 0, 0, 5, 0, 5]
        assert [sorted(ids[row == i].tolist()) for i in range(6)] == [sorted((" " + t).encode()) if t and "!" not in t else [] for t in texts]


def test_quality_rejects_strange_tokens(spark):
    """Ordinary sentences stay; letters in random order and one repeated phrase do not."""
    import random

    rng = random.Random(5)
    words = "the old river runs under a stone bridge and people walk along its green banks in summer while boats carry paper light and bread to town".split()
    plain = [" ".join(rng.choices(words, k=120)) + "." for _ in range(60)]
    noise = " ".join("".join(rng.choices("qxzjkvwpQXZJ", k=7)) for _ in range(120))
    varied = " ".join(f"{w}{'.' * (i % 7)}" for i, w in enumerate(["river"] * 120))
    rows = [(i, t, "en") for i, t in enumerate([*plain, noise, varied])]
    got = {r.doc_id: r.rejected_by for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i] == [] for i in range(60))
    assert "fertility" in got[60] and "entropy" in got[61]
