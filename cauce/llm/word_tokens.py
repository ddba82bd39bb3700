"""Token ids of whole texts by public vocabularies, put together from the ids of their words.

Where no token reaches over a blank or line break into the next word, and single ones stand between words,
each different word is encoded once per task. Other texts are encoded whole.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise

import numpy as np

from .packing import SPLIT, byte_ranks

#: Different words whose ids a task remembers.
REMEMBERED = 400_000
#: How pieces write a blank.
_BLANK = "▁"


class Vocabulary:
    """``tokens``: each id's bytes (empty where no text has them); ``encode``: ids of a text after a blank; ``many``: those of several.

    ``by_word``: whether a word's ids are the same wherever it follows a single blank or line break.
    """

    def __init__(self, tokens: list[bytes], encode: Callable[[str], list[int]], many: Callable[[list[str]], list[list[int]]], by_word: bool, fallback: list[int] | None = None):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.encode, self.many = encode, many
        #: Ids that stand for single bytes of characters without a token.
        self.fallback = np.zeros(len(tokens), bool)
        self.fallback[fallback or []] = True
        self.by_word = by_word

    def after_break(self, word: str) -> list[int]:
        """Ids of a text that follows a line break, the break included."""
        ids = self.encode("\n" + word)
        return ids[1:] if self.tokens[ids[0]] == b" " else self.encode("a\n" + word)[1:]


def byte_level(path: str) -> Vocabulary:
    """A byte-level vocabulary from its JSON file. Special tokens inside texts are plain text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    special = {t["content"] for t in stated["added_tokens"]}
    ranks = byte_ranks({t: i for t, i in stated["model"]["vocab"].items() if t not in special})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encode = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    # The split pattern parts words.
    return Vocabulary(tokens, lambda text: encode(" " + text), lambda texts: [encode(" " + text) for text in texts], by_word=True)


def pieces(path: str) -> Vocabulary:
    """A vocabulary of pieces with byte fallback, whose encoder puts a blank before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    single = [i for i in ids if model.is_byte(i)]
    tokens = [model.id_to_piece(i).replace(_BLANK, " ").encode() for i in ids]
    for i in single:
        tokens[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
    by_word = not any(b" " in t.lstrip(b" ") or b"\n" in t and len(t) > 1 for t in tokens)
    encode = partial(model.encode, num_threads=1)
    return Vocabulary(tokens, encode, encode, by_word, single)


class WordTokens(dict):
    """For texts after a blank: their ids by each of ``vocabularies``, as bytes of numbers of the type ``kind``.

    :meth:`of_all` gives None where the ids of one of them do not spell the text. The table itself
    remembers the ids of words.
    """

    def __init__(self, *vocabularies: Vocabulary):
        self.vocabularies = vocabularies
        self.by_word = all(v.by_word for v in vocabularies)
        self.kind = "H" if all(len(v.tokens) <= 1 << 16 for v in vocabularies) else "I"

    def ids(self, text: str, after_break: bool = False) -> tuple[bytes, ...] | None:
        want, out = (b"\n" if after_break else b" ") + text.encode(), []
        for v in self.vocabularies:
            ids = v.after_break(text) if after_break else v.encode(text)
            if b"".join(map(v.tokens.__getitem__, ids)) != want:
                return None
            out.append(array(self.kind, ids).tobytes())
        return tuple(out)

    def __missing__(self, word: str) -> tuple[bytes, ...] | None:
        found = self[word] = self.ids(word[1:], True) if word[:1] == "\n" else self.ids(word)
        return found

    def numbers(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several texts end to end, and where each text begins."""
        texts = list(texts)
        ids = np.frombuffer(b"".join(texts), self.kind).astype(np.int64)
        return ids, np.append(0, np.cumsum([len(t) // array(self.kind).itemsize for t in texts], dtype=np.int64))

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words that no line break precedes, encoded together."""
        want, columns = "".join(" " + word for word in words).encode(), []
        for v in self.vocabularies:
            found = v.many(words)
            ids = array(self.kind, chain.from_iterable(found))
            if b"".join(map(v.tokens.__getitem__, ids)) != want:
                return  # one of them has no ids: each is looked at when its turn comes
            size, ends = ids.itemsize, accumulate(map(len, found), initial=0)
            ids = ids.tobytes()
            columns.append([ids[size * a : size * b] for a, b in pairwise(ends)])
        self.update(zip(words, zip(*columns, strict=True), strict=True))

    def of_all(self, texts: Iterable[str | None]) -> list[tuple[bytes, ...] | None]:
        """The ids of each text; None for null and empty ones, too."""
        if len(self) > REMEMBERED:
            self.clear()
        out, split = [], {}
        for i, text in enumerate(texts):
            flat = (text or "").replace("\n", " ")
            if flat and self.by_word and " ".join(flat.split()) == flat:
                split[i] = text.replace("\n", " \n").split(" ")
                out.append(None)
            else:
                out.append(self.ids(text) if text else None)
        new = [word for word in set(chain.from_iterable(split.values())) - self.keys() if word[0] != "\n"]
        for low in range(0, len(new), 1000):
            self.learn(new[low : low + 1000])
        for i, words in split.items():
            found = [self[word] for word in words]
            out[i] = None if None in found else tuple(map(b"".join, zip(*found, strict=True)))
        return out


@lru_cache(maxsize=1)
def word_tokens(byte_path: str, piece_path: str) -> WordTokens:
    """Kept by the Python worker from task to task, with the words that it knows."""
    return WordTokens(byte_level(byte_path), pieces(piece_path))


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
