"""Byte-pair encoding by speculation and verification, and decoding.

Greedy longest matches propose the tokens of each new word. A proposal is the
true encoding exactly when no merge would cross the seam between any two
neighbouring tokens, which is tested for all seams of a batch at once. Only
words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from branchlens.llm.batches import text_slices
from branchlens.llm.vocabulary import Vocabulary, default_file, token_bytes

NEVER = 2**40  # later than any merge
LONG_WORD = 256  # bytes
KNOWN_BYTES = 50_000_000  # memory for words that a task remembers before starting afresh
WORD_BYTES = 250  # of it for each word, besides its letters and ids
SLICE_CHARS = 500_000  # text handled at once


class Encoder:
    """Encodes texts with one vocabulary and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        size = max(vocabulary.tokens) + 1
        self.rank = {(a, b): (rank, token) for rank, (a, b, token) in enumerate(vocabulary.merges)}
        # how each token was made: the step, and its two parts; single bytes at step -1
        self.made = np.full(size, -1, np.int64)
        self.first, self.second = np.arange(size), np.arange(size)
        for rank, (a, b, token) in enumerate(vocabulary.merges):
            self.made[token], self.first[token], self.second[token] = rank, a, b
        self._single = np.array([vocabulary.ids[bytes([b])] for b in range(256)])
        self._made_by = np.array([token for _, _, token in vocabulary.merges])
        self._size = size
        codes = np.array([a * size + b for a, b, _ in vocabulary.merges], np.int64)
        self._order = np.argsort(codes)
        self._codes = codes[self._order]
        usable = self._reachable()
        self.proposals = {word: i for word, i in vocabulary.ids.items() if usable[i]}
        self.longest = max(map(len, self.proposals))
        self.known: dict = {}
        self.known_bytes = 0

    def _merge_step(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The step that merges each pair, NEVER where none does."""
        wanted = left * self._size + right
        at = np.minimum(np.searchsorted(self._codes, wanted), len(self._codes) - 1)
        return np.where(self._codes[at] == wanted, self._order[at], NEVER)

    def seam_holds(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge before step ``until`` crosses the seam between two tokens.

        Goes back in time from the finished tokens. At each stage the two parts
        beside the seam would merge if that step came before either part was
        used up; then the later-made part is taken apart.
        """
        holds = np.ones(len(left), bool)
        at, x, y = np.arange(len(left)), left.copy(), right.copy()
        x_until = np.full(len(left), NEVER) if until is None else until.copy()
        y_until = x_until.copy() if until is None else until - 1
        while len(at):
            step = self._merge_step(x, y)
            crossed = (step < x_until) & (step <= y_until)
            holds[at[crossed]] = False
            made_x, made_y = self.made[x], self.made[y]
            undo_x = made_x > made_y
            x_until = np.where(undo_x, made_x, x_until)
            y_until = np.where(undo_x, y_until, made_y)
            x, y = np.where(undo_x, self.second[x], x), np.where(undo_x, y, self.first[y])
            on = ~crossed & ((made_x >= 0) | (made_y >= 0))
            at, x, y, x_until, y_until = at[on], x[on], y[on], x_until[on], y_until[on]
        return holds

    def _reachable(self) -> np.ndarray:
        """Tokens that encoding their own bytes gives back."""
        merged = np.array([token for _, _, token in self.vocabulary.merges])
        usable = np.ones(self._size, bool)
        usable[merged] = self.seam_holds(self.first[merged], self.second[merged], self.made[merged])
        for a, b, token in self.vocabulary.merges:
            usable[token] &= usable[a] and usable[b]
        return usable

    def propose(self, word: bytes) -> list[int]:
        """Tokens of a word by greedy longest match."""
        tokens, start, proposals = [], 0, self.proposals
        while start < len(word):
            end = min(len(word), start + self.longest)
            while (token := proposals.get(word[start:end])) is None:
                end -= 1
            tokens.append(token)
            start = end
        return tokens

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of words by carrying out their merges in order, one in each word at a time."""
        if not words:
            return []
        done: list[list[int]] = [self._merge_long(w) if len(w) > LONG_WORD else [] for w in words]
        short = [i for i, w in enumerate(words) if len(w) <= LONG_WORD]
        token = self._single[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        word = np.repeat(short, [len(words[i]) for i in short])
        step = self._steps_within(token, word)
        while len(token):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(step, starts)
            sizes = np.diff(np.append(starts, len(word)))
            finished = best == NEVER
            for start, size in zip(starts[finished].tolist(), sizes[finished].tolist()):
                done[word[start]] = token[start : start + size].tolist()
            at = np.flatnonzero((step == np.repeat(best, sizes)) & (step < NEVER))
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])] if len(at) else at  # leftmost of each word
            token[at] = self._made_by[step[at]]
            stay = np.repeat(~finished, sizes)
            stay[at + 1] = False
            place = (np.cumsum(stay) - 1)[at]
            token, word, step = token[stay], word[stay], step[stay]
            for beside in (place, place[place > 0] - 1):
                last = np.minimum(beside + 1, len(token) - 1)
                joined = self._merge_step(token[beside], token[last])
                step[beside] = np.where((word[beside] == word[last]) & (last > beside), joined, NEVER)
        return done

    def _steps_within(self, token: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The step that merges each token with the next one of its word, NEVER where none does."""
        if not len(token):
            return np.zeros(0, np.int64)
        return np.append(np.where(word[1:] == word[:-1], self._merge_step(token[:-1], token[1:]), NEVER), NEVER)

    def _merge_long(self, word: bytes) -> list[int]:
        """Tokens of one word by a queue of merges, for words too long to search again for each merge."""
        token = self._single[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        todo: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(word):
                pair = token[left], token[after[left]]
                if pair in self.rank:
                    heapq.heappush(todo, (self.rank[pair][0], left, *pair))

        for i in range(len(word) - 1):
            offer(i)
        while todo:
            _, left, a, b = heapq.heappop(todo)
            right = after[left]
            if token[left] != a or right >= len(word) or token[right] != b:
                continue
            token[left], token[right] = self.rank[a, b][1], -1
            after[left] = after[right]
            if after[right] < len(word):
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [t for t in token if t >= 0]

    def _learn(self, words: list) -> None:
        """Encode new words and remember them."""
        plain = [w for w in words if isinstance(w, str)]
        spelled = [w.encode("utf-8", "replace") for w in plain]
        proposed = [self.propose(w) for w in spelled]
        flat = np.array([t for tokens in proposed for t in tokens], np.int64)
        owner = np.repeat(np.arange(len(plain)), [len(tokens) for tokens in proposed])
        seams = np.flatnonzero(owner[1:] == owner[:-1])
        broken = np.unique(owner[seams[~self.seam_holds(flat[seams], flat[seams + 1])]]).tolist()
        for i, tokens in zip(broken, self.merge([spelled[i] for i in broken])):
            proposed[i] = tokens
        lengths = [len(tokens) for tokens in proposed]
        packed = np.fromiter((t for tokens in proposed for t in tokens), "<u4", sum(lengths)).tobytes()
        end = 0
        for word, length in zip(plain, lengths):
            start, end = end, end + 4 * length
            self.known[word] = packed[start:end]
            self.known_bytes += WORD_BYTES + 4 * length + len(word)
        for word in words:
            if not isinstance(word, str):
                self.known[word] = np.array([self.vocabulary.special[word[0]]], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.vocabulary.words(text) for text in texts]
        if self.known_bytes > KNOWN_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = {word for words in split for word in words if word not in self.known}
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def _decoder(tokens: dict[int, bytes]) -> Callable[[bytes], str]:
    """Text of packed ids; bytes that aren't UTF-8 become U+FFFD."""
    return lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode(text: Column, vocabulary_file: str | None = None) -> Column:
    """Token ids of a text as binary, four little-endian bytes each; empty for null.

    Gives what the vocabulary's own library gives without added special tokens;
    the name of a special token within a text becomes that token. Texts are
    encoded whole; the longest must fit in a task several times.
    """
    with open(vocabulary_file or default_file(), encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(content))
        for texts in batches:
            yield pa.array([ids for _, part in text_slices(texts, SLICE_CHARS) for ids in encoder.encode(part)], pa.binary())

    # marked so that Spark doesn't encode again for each use of the column
    return F.arrow_udf(run, "binary").asNondeterministic()(text)


def decode(ids: Column, vocabulary_file: str | None = None) -> Column:
    """Text of token ids in the form ``encode`` gives; bytes that aren't UTF-8 become U+FFFD."""
    with open(vocabulary_file or default_file(), encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoded = _decoder(token_bytes(json.loads(content)))
        for encoded in batches:
            yield pa.array([decoded(ids.as_py() or b"") for ids in encoded], pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(ids)


def encode_and_decode(text: Column, vocabulary_file: str | None = None) -> Column:
    """Struct of the token ``ids`` of a text, as ``encode`` gives them, and the ``text`` that they decode to.

    Both happen in one Python process with one vocabulary, where ``decode(encode(text))`` needs two.
    """
    with open(vocabulary_file or default_file(), encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(content))
        decoded = _decoder(encoder.vocabulary.tokens)
        for texts in batches:
            done = [(ids, decoded(ids)) for _, part in text_slices(texts, SLICE_CHARS) for ids in encoder.encode(part)]
            columns = [pa.array([ids for ids, _ in done], pa.binary()), pa.array([text for _, text in done], pa.string())]
            yield pa.StructArray.from_arrays(columns, names=["ids", "text"])

    return F.arrow_udf(run, "ids binary, text string").asNondeterministic()(text)


def token_count(ids: Column) -> Column:
    """Number of tokens in encoded ids."""
    return (F.octet_length(ids) / 4).cast("long")
