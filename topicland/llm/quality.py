"""Quality classifier on supervised subword embeddings.

A document is the average of learned vectors: one for each hashed word, each hashed pair of
neighbouring words and each hashed run of four bytes. A softmax layer turns the average into the
probabilities of both labels. Vectors and layer are fitted together by stochastic gradient
descent on a bounded sample of labelled documents.

Since the layer is linear, each vector acts on the score only through its product with the
layer's weights. Scoring uses these products: one number a bucket, small enough to ship with
the task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicland.llm import hashing, samples

BITS = 15  # buckets for each kind of feature, as a power of two
KINDS = 3
_REPEATED = np.uint64(0x5851F42D4C957F2D)
_GRAM = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_BLOCK = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log odds of label 1, and the bias."""

    gains: np.ndarray
    bias: float


def _word_buckets(data, offsets):
    """Buckets of words and word pairs, and where each row's words begin and end.

    A word that equals the one before it gives the same pair bucket whatever the word is, so
    that stuttering text looks alike.
    """
    starts = hashing.word_starts(data, offsets)
    words = hashing.word_hashes(data, starts)
    rows = hashing.words_of_rows(starts, offsets)
    pairs = hashing.shingles(words, 2)
    pairs[words[1:] == words[:-1]] = _REPEATED
    shift = np.uint64(64 - BITS)
    return (words >> shift).astype(np.int32), (pairs >> shift).astype(np.int32), rows


def _gram_blocks(data, offsets):
    """Runs of four bytes, a block at a time: first row, row bounds within the block, buckets."""
    row, low = 0, 0
    while low < len(data):
        row = int(np.searchsorted(offsets, low, "right")) - 1
        high = min(low + _BLOCK, len(data))
        last = int(np.searchsorted(offsets, high, "left"))
        piece = data[low : high + 3].astype(np.uint32)
        count = len(piece) - 3
        if count > 0:
            grams = piece[:count] * _GRAM[0]
            for k in (1, 2, 3):
                grams += piece[k : k + count] * _GRAM[k]
            grams ^= grams >> np.uint32(15)
            grams *= _GRAM[0]
            # A row's last three bytes begin no run of four.
            begin = np.clip(offsets[row:last] - low, 0, count)
            end = np.clip(offsets[row + 1 : last + 1] - 3 - low, 0, count)
            yield row, begin, np.maximum(begin, end), (grams >> np.uint32(32 - BITS)).astype(np.int32)
        low = high


def _sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each begin up to its end; empty stretches give 0."""
    out = np.zeros(len(begin))
    some = np.flatnonzero(begin < end)
    if len(some):
        bounds = np.stack([begin[some], end[some]], 1).ravel()
        out[some] = np.add.reduceat(np.append(values, 0.0), bounds)[::2]
    return out


def log_odds(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Log odds of label 1 for each whole text."""
    data, offsets = hashing.utf8(texts)
    total = np.full(len(texts), model.bias)
    if not len(data):
        return total
    size = 1 << BITS
    words, pairs, rows = _word_buckets(data, offsets)
    begin, end = rows[:-1], rows[1:]
    total += _sums(model.gains[words], begin, end) / np.maximum(end - begin, 1) / KINDS
    last = np.maximum(end - 1, begin)
    total += _sums(model.gains[size + pairs], begin, last) / np.maximum(last - begin, 1) / KINDS
    grams = np.zeros(len(texts))
    for row, low, high, buckets in _gram_blocks(data, offsets):
        grams[row : row + len(low)] += _sums(model.gains[2 * size + buckets], low, high)
    return total + grams / np.maximum(np.diff(offsets) - 3, 1) / KINDS


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's buckets and their weights in its average."""
    data, offsets = hashing.utf8(pa.array([text]))
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0)
    size = 1 << BITS
    words, pairs, _ = _word_buckets(data, offsets)
    kinds = [words, pairs, np.concatenate([b[low[0] : high[0]] for _, low, high, b in _gram_blocks(data, offsets)] or [words[:0]])]
    weights = np.zeros(KINDS * size)
    for k, buckets in enumerate(kinds):
        if len(buckets):
            weights[k * size : (k + 1) * size] = np.bincount(buckets, minlength=size) / len(buckets) / KINDS
    used = np.flatnonzero(weights)
    return used.astype(np.int32), weights[used].astype(np.float32)


def fit(sample: pa.Table, dimensions: int = 8, epochs: int = 3, rate: float = 0.3, seed: int = 11) -> QualityModel:
    """Fit vectors and softmax layer to ``text`` and ``label`` by stochastic gradient descent.

    Steps are scaled by each weight's past gradients (AdaGrad). With one label only, or without
    rows, every document gets that label's smoothed share.
    """
    labels = np.asarray(sample["label"].to_pylist(), np.int64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (KINDS << BITS, dimensions)) / dimensions
    layer = np.zeros((dimensions, 2))
    bias = np.log([1 - share, share])
    if len(set(labels.tolist())) == 2:
        examples = [_features(x or "") for x in sample["text"].to_pylist()]
        past, past_layer = np.full(vectors.shape, 1e-8), np.full(layer.shape, 1e-8)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in random.permutation(len(labels)):
                used, weights = examples[i]
                rows = vectors[used]
                average = weights @ rows
                odds = average @ layer + bias
                error = np.exp(odds - odds.max())
                error /= error.sum()
                error[labels[i]] -= 1
                back = weights[:, None] * (layer @ error)
                change = np.outer(average, error)
                past[used] += back**2
                vectors[used] = rows - step * back / np.sqrt(past[used])
                past_layer += change**2
                layer -= step * change / np.sqrt(past_layer)
                bias -= 0.02 * step * error
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 3000, max_chars: int = 50_000) -> QualityModel:
    """Fit a model on at most ``rows`` documents of ``labels``, each of up to ``max_chars``."""
    return fit(samples.labelled_texts(documents, labels, label, rows, max_chars))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, over whole texts.

    A null or empty text gets the score of the bias alone; repeated rows are scored each.
    """

    def scores(batches):
        for batch in batches:
            for part, texts in hashing.parts(batch, "text"):
                odds = np.clip(log_odds(model, texts), -500, 500)
                yield pa.record_batch([part.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")


