"""Toxicity scores from subword bags: a text is the average of its words' vectors, and a word's vector
the average of those of its character n-grams, so unseen misspellings share what known words learned.

The n-gram vectors and the softmax layer over the averaged vector are trained together in NumPy on a
bounded sample; every text is then scored whole. Because the layer is linear, a trained model comes
down to one number per n-gram, which is all that the scoring tasks carry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import PrefixHash, U64, mix, slices, text_bytes, word_spans
from .frames import Carried, quoted

GRAMS = (3, 4, 5, 6)
#: Training texts that an n-gram must occur in.
SEEN = 3
#: Share of every weight that a training step takes back, which keeps chance n-grams small.
DECAY = 0.002
BUCKETS = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


@dataclass(frozen=True)
class SubwordModel:
    """``weights``: what each n-gram bucket adds to the toxic class's lead over the other; ``bias``: the lead without words."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        words, rows = word_bags(data, offsets)
        total = np.zeros(rows[-1])
        for word, bucket in words:
            total += np.bincount(word, self.weights[bucket], rows[-1])
        sums = np.append(0, np.cumsum(total))
        count = np.diff(rows)
        lead = self.bias + (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(lead, -500, 500)))


def word_bags(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each n-gram length the (word, bucket) pairs, and each row's first word.

    N-grams are taken over the lower-cased word with a blank on either side. A word's pairs are not
    weighted here: callers give the bag of a word the weight of its n-grams together.
    """
    starts, ends, rows = word_spans(data, offsets)
    length = ends - starts + 2
    padded = np.full(int(length.sum()), 32, np.uint8)
    begin = np.cumsum(length) - length
    word = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(padded)) - begin[word]
    letter = (place > 0) & (place < length[word] - 1)
    padded[letter] = _LOWER[data[(starts[word] + place - 1)[letter]]]
    hashes, out = PrefixHash(padded), []
    for n in GRAMS:
        at = np.flatnonzero(place + n <= length[word])
        out.append((word[at], (mix(hashes.of(at, at + n) + U64(n)) >> U64(64 - 18)).astype(np.int64)))
    whole = np.arange(len(length))
    out.append((whole, (mix(hashes.of(begin, begin + length)) >> U64(64 - 18)).astype(np.int64)))
    return out, rows


def train(texts: pa.Array, labels: np.ndarray, size: int = 8, rounds: int = 100, rate: float = 0.3, seed: int = 7) -> SubwordModel:
    """Fit n-gram vectors of ``size`` numbers and the softmax layer together by Adam on all texts.

    ``labels`` are 0, 1 or, where a text's labels differ, the share of 1.
    With two classes only the difference of their outputs matters, so that is what is summed."""
    data, offsets = text_bytes(texts)
    parts = []
    for first, last in slices(offsets, 1 << 18):
        bags, rows = word_bags(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        owner = np.repeat(np.arange(last - first), np.diff(rows))
        # One entry for each n-gram of a document, however often it occurs there.
        key, times = np.unique(np.concatenate([owner[word] * BUCKETS + bucket for word, bucket in bags]), return_counts=True)
        share = times / np.maximum(np.diff(rows), 1)[key // BUCKETS]
        parts.append(((first + key // BUCKETS).astype(np.int32), (key % BUCKETS).astype(np.int32), share.astype(np.float32)))
    document, bucket, share = (np.concatenate(column) for column in zip(*parts, strict=True))
    del parts
    common = np.bincount(bucket, minlength=BUCKETS) >= SEEN
    used, place = np.flatnonzero(common), (np.cumsum(common) - 1).astype(np.int32)
    # Entries are summed in blocks, so a step needs little memory beyond them.
    entries = []
    for low in range(0, len(bucket), 1 << 19):
        known = common[bucket[low : low + (1 << 19)]]
        own, gram, weight = (column[low : low + (1 << 19)][known] for column in (document, bucket, share))
        entries.append((own, place[gram], weight))
    del document, bucket, share
    rng = np.random.default_rng(seed)
    values = [rng.normal(0, 0.01, (len(used), size)), rng.normal(0, 0.5, (size, 2)), np.zeros(2)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, rounds + 1):
        vectors, layer, bias = values
        each = vectors @ (layer[:, 1] - layer[:, 0])
        lead = sum(np.bincount(own, weight * each[gram], len(labels)) for own, gram, weight in entries) + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-np.clip(lead, -500, 500))) - labels) / len(labels)
        pull = sum(np.bincount(gram, weight * error[own], len(used)) for own, gram, weight in entries)[:, None] * [-1, 1]
        slopes = (pull @ layer.T, vectors.T @ pull, error.sum() * np.array([-1, 1]))
        for value, slope, (first, second) in zip(values, slopes, moments, strict=True):
            value *= 1 - DECAY
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    vectors, layer, bias = values
    weights = np.zeros(BUCKETS)
    weights[used] = vectors @ (layer[:, 1] - layer[:, 0])
    return SubwordModel(weights, float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = 3000) -> SubwordModel:
    """Train on at most ``most`` different labelled texts, taken by a hash of the text, so a rerun takes the same.

    ``labels`` names documents by ``id_col``. Only ids and hashes are joined; the chosen texts are fetched
    afterwards. A text counts once however often it is repeated, with the average of its labels, so one that
    makes up much of the table does not crowd out others. Rows without a label are left out; a null text
    counts as empty. With no labelled row the model scores every text 0.5.
    """
    key, text = F.col(quoted(id_col)), F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    label = F.col(quoted(label_col))
    marked = labels.where(label.isin(0, 1)).select(key.alias("id"), label.cast("int").alias("label"))
    chosen = (
        docs.select(key.alias("id"), F.xxhash64(text).alias("name")).join(marked, "id")
        .groupBy("name").agg(F.avg("label").alias("label")).orderBy("name").limit(most)
    )
    named = docs.select(text.alias("text")).withColumn("name", F.xxhash64("text"))
    sample = named.join(F.broadcast(chosen), "name").groupBy("name").agg(F.min("text").alias("text"), F.first("label").alias("label")).orderBy("name").toArrow()
    if not sample.num_rows:
        return SubwordModel(np.zeros(BUCKETS), 0.0)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The other columns with ``text`` and ``score``, the model's probability that the text is toxic.

    Null and empty texts get the score of a text without words. Every row is kept, repeats included.
    """
    carried = Carried(docs, id_col, text_col)
    frame = carried.frame.select("rest", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            scores = [
                model.scores(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets, 1 << 20)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))], ["rest", "text", "score"])

    schema = f"rest {frame.schema['rest'].dataType.simpleString()}, text string, score double"
    return carried.restore(frame.mapInArrow(score, schema), **{text_col: F.col("text"), "score": F.col("score")})
