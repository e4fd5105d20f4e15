"""Word-piece counts by a longest-match automaton.

Greedy word-piece cutting takes, again and again, the longest vocabulary piece that the rest of
a word begins with. Trying lengths one by one takes time that grows with the square of the word.
Here the vocabulary is a trie in which every node also knows where to go on when the next letter
doesn't fit (its failure link) and how many pieces are complete by then. A word is read once,
letter by letter, and no piece is ever built.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from topicland.llm import hashing

END = 256  # added to the last byte of a word: the letter and the mark are one symbol
SYMBOLS = 2 * END
REMEMBERED = 200_000  # words whose counts a task keeps at hand

# Contractions, runs of letters, single digits, and runs of anything else but white space.
WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


@dataclass(frozen=True)
class Automaton:
    """Next nodes by ``node * SYMBOLS + symbol``; failure links (-1: none) and pieces complete, by node."""

    following: dict[int, int]
    failure: list[int]
    complete: list[int]


def build(pieces: list[tuple[int, ...]]) -> Automaton:
    """The automaton of a vocabulary of symbol sequences (bytes; the last one plus END where a piece ends its word)."""
    following: dict[int, int] = {}
    parents, symbols, ends = [0], [0], [False]
    for piece in pieces:
        node = 0
        for symbol in piece:
            edge = node * SYMBOLS + symbol
            node = following.get(edge, 0)
            if not node:
                node = following[edge] = len(parents)
                parents.append(edge // SYMBOLS)
                symbols.append(symbol)
                ends.append(False)
        ends[node] = bool(node)
    depth = [0] * len(parents)
    for node in range(1, len(parents)):  # parents come before their children
        depth[node] = depth[parents[node]] + 1
    failure, complete = [-1] * len(parents), [0] * len(parents)
    for node in sorted(range(1, len(parents)), key=depth.__getitem__):
        if ends[node]:
            failure[node], complete[node] = 0, 1
            continue
        at, count = failure[parents[node]], complete[parents[node]]
        while at >= 0 and at * SYMBOLS + symbols[node] not in following:
            count += complete[at]
            at = failure[at]
        if at >= 0:
            failure[node], complete[node] = following[at * SYMBOLS + symbols[node]], count
    return Automaton(following, failure, complete)


def count_pieces(automaton: Automaton, word: str) -> int:
    """How many pieces greedy longest match cuts ``word`` into; 1 if the vocabulary can't spell it."""
    following, failure, complete = automaton.following, automaton.failure, automaton.complete
    node = count = 0
    symbols = [*word.encode()]
    symbols[-1] += END
    for symbol in symbols:
        while (after := following.get(node * SYMBOLS + symbol)) is None:
            count += complete[node]
            node = failure[node]
            if node < 0:
                return 1
        node = after
    while node:
        count += complete[node]
        node = failure[node]
        if node < 0:
            return 1
    return count


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """The pieces of a tokenizer file whose pieces spell bytes and mark the ends of words.

    Such files write each byte as one printable character: bytes that print stand for
    themselves, the others follow from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printing}
    spelled |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(printing))}
    suffix, pieces = model.get("end_of_word_suffix") or "", []
    for piece in model["vocab"]:
        last = bool(suffix) and piece.endswith(suffix)
        letters = piece[: len(piece) - len(suffix)] if last else piece
        if letters and all(c in spelled for c in letters):
            pieces.append((*(spelled[c] for c in letters[:-1]), spelled[letters[-1]] + END * last))
    return pieces


def count_tokens(documents: DataFrame, automaton: Automaton) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row, over whole lower-cased texts.

    A null, empty or blank text has 0 of both; repeated rows are counted each.
    """

    def counts(batches):
        known: dict[str, int] = {}
        for batch in batches:
            for part, texts in hashing.parts(batch, "text"):
                words_of, tokens_of = [], []
                for text in texts:
                    words = tokens = 0
                    for found in WORDS.finditer(text.as_py().lower()):
                        word = found[0]
                        count = known.get(word)
                        if count is None:
                            if len(known) >= REMEMBERED:
                                known.clear()
                            count = known[word] = count_pieces(automaton, word)
                        words += 1
                        tokens += count
                    words_of.append(words)
                    tokens_of.append(tokens)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(words_of, pa.int64()), pa.array(tokens_of, pa.int64())],
                    ["doc_id", "n_words", "n_tokens"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(counts, f"doc_id {kind}, n_words long, n_tokens long")
