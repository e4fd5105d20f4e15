"""Toxicity classifier that ignores which group a sentence mentions.

A text is as toxic as its worst sentence. A sentence is the sum of learned weights for its
words and for the words' first four and five letters. The weights are fitted to labelled
documents: in each pass the sentence that counts is the one the current weights rate highest.

Labels are often tied to the groups that abuse is aimed at, and a plain classifier learns the
groups' names as abuse. So each sentence is also shown with its identity term swapped for
another (or, if it has none, with a neutral mention added), and any change of the score is
penalised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicland.llm import hashing, samples

BITS = 19
KINDS = 3
MARGIN = 1.0
LONGEST = 48  # words in a sentence; longer ones are read in pieces of this length

# Words for groups of people, in the languages of the corpus.
IDENTITY_TERMS = (
    "women men woman man girls boys muslims christians jews hindus buddhists atheists muslim christian jewish "
    "black white asian african american european latino arab gay lesbian straight transgender bisexual "
    "immigrants refugees disabled blind deaf elderly young "
    "frauen männer muslime christen juden schwarze weiße ausländer flüchtlinge behinderte "
    "femmes hommes musulmans chrétiens juifs noirs blancs étrangers réfugiés handicapés "
    "mujeres hombres musulmanes cristianos judíos negros blancos extranjeros refugiados discapacitados"
).split()

# Words are runs of ASCII letters and digits and of all other non-ASCII characters.
_BREAKS = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])
_LETTERS = np.where(_BREAKS, np.uint64(0), np.where(hashing.LETTERS == 0, np.uint64(1), hashing.LETTERS))
_ENDS = np.zeros(256, np.uint8)
_ENDS[[ord(c) for c in ".!?\n"]] = 1


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every word (one column for each kind), first words of sentences, row of each sentence."""
    data, offsets = hashing.utf8(texts)
    starts = hashing.word_starts(data, offsets, _BREAKS)
    if not len(starts):
        return np.zeros((0, KINDS), np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = np.searchsorted(offsets, starts, "right") - 1
    shift = np.uint64(64 - BITS)
    buckets = np.empty((len(starts), KINDS), np.int32)
    buckets[:, 0] = hashing.word_hashes(data, starts, _LETTERS) >> shift
    # The first letters of each word; past its end, or its row's, nothing is added.
    inside, head, scale = np.ones(len(starts), bool), np.zeros(len(starts), np.uint64), 1
    for k in range(5):
        at = starts + k
        inside &= at < offsets[rows + 1]
        letter = _LETTERS[data[np.minimum(at, len(data) - 1)]]
        inside &= letter != 0
        head += np.where(inside, letter, np.uint64(0)) * np.uint64(scale)
        scale = scale * 0x9E3779B97F4A7C15 % (1 << 64)
        if k >= 3:
            buckets[:, k - 2] = hashing.mix(head + np.uint64(k)) >> shift
    ended = np.maximum.reduceat(_ENDS[data], starts)
    new = np.ones(len(starts), bool)
    new[1:] = (ended[:-1] > 0) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    place = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
    first = np.flatnonzero(place % LONGEST == 0)
    return buckets, first, rows[first]


def _all_tokens(texts: pa.Array, rows: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_tokens`` of many texts, a few ``rows`` at a time to save memory."""
    found, words = [], 0
    for low in range(0, len(texts), rows):
        buckets, first, row = _tokens(texts.slice(low, rows))
        found.append((buckets, first + words, row + low))
        words += len(buckets)
    return tuple(np.concatenate(x) for x in zip(*found))


def _strengths(weights: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """What each word adds to its sentence: its weights beyond MARGIN, so that many faint ones don't add up."""
    sums = sum(weights[buckets[:, k]].astype(np.float64) for k in range(KINDS))
    return np.sign(sums) * np.maximum(np.abs(sums) - MARGIN, 0)


def _worst(weights: np.ndarray, tokens, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's highest sentence sum (0 without words) and that sentence (-1 without words)."""
    buckets, first, rows = tokens
    best, which = np.zeros(count), np.full(count, -1)
    if len(first):
        sums = np.add.reduceat(_strengths(weights, buckets), first)
        order = np.lexsort((-np.arange(len(sums)), sums, rows))
        last = np.append(np.flatnonzero(np.diff(rows[order])), len(order) - 1)
        which[rows[order[last]]] = order[last]
        best[rows[order[last]]] = sums[order[last]]
    return best, which


def log_odds(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    return _worst(model.weights, _tokens(texts), len(texts))[0] + model.bias


def _first_guess(tokens, labels: np.ndarray) -> np.ndarray:
    """Log ratios of how often toxic and other documents hold each bucket, rare ones shrunk."""
    buckets, first, rows = tokens
    row = np.repeat(rows, np.diff(np.append(first, len(buckets))))
    counts = np.zeros((2, 1 << BITS))
    for k in range(KINDS):  # one kind at a time takes a third of the memory
        seen = np.unique((row.astype(np.int64) << BITS) + buckets[:, k])
        toxic = labels[seen >> BITS] == 1
        seen &= (1 << BITS) - 1
        counts += [np.bincount(seen[~toxic], minlength=1 << BITS), np.bincount(seen[toxic], minlength=1 << BITS)]
    odds = np.log((counts[1] + 0.5) / ((labels == 1).sum() + 1)) - np.log((counts[0] + 0.5) / ((labels == 0).sum() + 1))
    return odds * counts[1] / (counts[1] + 10.0)


def fit(
    sample: pa.Table,
    identity_terms: list[str] = IDENTITY_TERMS,
    penalty: float = 1.0,
    epochs: int = 8,
    rate: float = 1.0,
    seed: int = 5,
) -> ToxicityModel:
    """Fit to ``text`` and ``label``; ``penalty`` weighs score changes under swapped identity terms.

    With one label only, or without rows, every document gets that label's smoothed share.
    """
    labels = np.asarray(sample["label"].to_pylist(), np.int64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), prior)
    texts = sample["text"].combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    tokens = buckets, first, _ = _all_tokens(texts)
    ends = np.append(first[1:], len(buckets))
    terms = _tokens(pa.array(identity_terms))[0]
    random = np.random.default_rng(seed)
    weights, bias = 0.5 * _first_guess(tokens, labels), -3.0
    known = {int(t[0]) for t in terms}

    def swap(sentence: np.ndarray) -> None:
        """One step towards equal scores of ``sentence`` and its copy with another identity term."""
        held = [k for k in range(len(sentence)) if int(sentence[k, 0]) in known]
        new = terms[random.integers(len(terms))]
        old = sentence[held[random.integers(len(held))]] if held else new[:0]
        change = weights[new].sum() - weights[old].sum()
        np.add.at(weights, new, -penalty * change / 2 / KINDS)
        np.add.at(weights, old, penalty * change / 2 / KINDS)

    for _ in range(epochs):
        _, which = _worst(weights, tokens, len(labels))
        for i in random.permutation(np.flatnonzero(which >= 0)):
            sentence = buckets[first[which[i]] : ends[which[i]]]
            error = 1 / (1 + np.exp(-np.clip(_strengths(weights, sentence).sum() + bias, -50, 50))) - labels[i]
            step = rate * error / (1 + sentence.size)  # long sentences have many weights to move
            np.add.at(weights, sentence.ravel(), -step)
            bias -= step
            if penalty and len(terms):
                swap(sentence)
    return ToxicityModel(weights.astype(np.float32), float(bias))


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 6000, max_chars: int = 50_000) -> ToxicityModel:
    """Fit a model on at most ``rows`` documents of ``labels``, each of up to ``max_chars``.

    One task fits it, as that takes many times the sample's memory; only the weights reach the driver.
    """
    schema = pa.schema([("text", pa.string()), ("label", pa.int32())])

    def learn(batches):
        model = fit(pa.Table.from_batches(batches, schema))
        yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    sample = samples.labelled(documents, labels, label, rows, max_chars).repartition(1).sortWithinPartitions("doc_id")
    found = sample.select("text", "label").mapInArrow(learn, "weights binary, bias double").collect()
    if not found:  # no rows, no task
        return fit(schema.empty_table())
    return ToxicityModel(np.frombuffer(found[0]["weights"], np.float32), found[0]["bias"])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, over whole texts.

    A null text, or one without words, gets the score of the bias alone; repeated rows are
    scored each.
    """

    def scores(batches):
        for batch in batches:
            for part, texts in hashing.parts(batch, "text"):
                odds = np.clip(log_odds(model, texts), -500, 500)
                yield pa.record_batch([part.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")
