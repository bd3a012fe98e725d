"""Counts word pieces without building them.

Greedy longest-match pieces of a word are counted in one pass over its bytes. A
trie holds the vocabulary. Where it has no way on, a node's failure link leads to
the state that remains after the pieces found so far are taken off, and the node
knows how many those are. Each byte is read once, whatever the pieces are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from branchlens.llm.vocabulary import Vocabulary, default_file

KNOWN_WORDS = 1_000_000  # words remembered per task before starting afresh
ROOT = 0


class PieceCounter:
    """Longest-match automaton over a set of pieces; a byte that begins no piece counts as one."""

    def __init__(self, pieces: list[bytes]):
        self.step: dict[int, int] = {}  # (node * 256 + byte) -> node
        parent, byte_in, whole = [ROOT], [0], [False]
        for piece in [*pieces, *(bytes([b]) for b in range(256))]:
            node = ROOT
            for byte in piece:
                child = self.step.get(node << 8 | byte)
                if child is None:
                    child = self.step[node << 8 | byte] = len(parent)
                    parent.append(node)
                    byte_in.append(byte)
                    whole.append(False)
                node = child
            whole[node] = True
        self.fail, self.popped, self.left = [ROOT] * len(parent), [0] * len(parent), [0] * len(parent)
        for node in self._by_depth(parent):
            if whole[node]:
                self.popped[node] = 1
            else:
                at, count = self.fail[parent[node]], self.popped[parent[node]]
                while (after := self.step.get(at << 8 | byte_in[node])) is None:
                    count += self.popped[at]
                    at = self.fail[at]
                self.fail[node], self.popped[node] = after, count
            self.left[node] = self.popped[node] + self.left[self.fail[node]]

    @staticmethod
    def _by_depth(parent: list[int]) -> list[int]:
        depth = [0] * len(parent)
        for node in range(1, len(parent)):  # parents come before their children
            depth[node] = depth[parent[node]] + 1
        return sorted(range(1, len(parent)), key=depth.__getitem__)

    def count(self, word: bytes) -> int:
        """Number of greedy longest-match pieces of a word."""
        step, fail, popped = self.step, self.fail, self.popped
        node = pieces = 0
        for byte in word:
            while (after := step.get(node << 8 | byte)) is None:
                pieces += popped[node]
                node = fail[node]
            node = after
        return pieces + self.left[node]


def piece_counts(text: Column, vocabulary_file: str | None = None) -> Column:
    """Struct of ``n_words`` and ``n_tokens`` of a text, both 0 for null or empty texts.

    Words are split as the vocabulary's tokenizer splits them, with the space
    before a word as part of it. A special token counts as one word and one piece.
    """
    with open(vocabulary_file or default_file(), encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(content)
        count = PieceCounter(list(vocabulary.ids)).count
        known: dict = {}
        for texts in batches:
            n_words, n_tokens = [], []
            for value in texts:
                words = vocabulary.words(value.as_py() or "")
                for word in set(words).difference(known):
                    known[word] = count(word.encode("utf-8", "replace")) if isinstance(word, str) else 1
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
                if len(known) > KNOWN_WORDS:
                    known.clear()
            columns = [pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.StructArray.from_arrays(columns, names=["n_words", "n_tokens"])

    return F.arrow_udf(run, "n_words long, n_tokens long").asNondeterministic()(text)
