"""Byte-pair encoding with a tokenisation automaton compiled from the merges.

The automaton reads tokens, not bytes: it accepts exactly those sequences that
byte-pair encoding can produce, one for each string.  Encoding a word means to
find its one accepted path; decoding writes the labels of the arcs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from admart.llm.text import bound_batches

TOKENIZER_FILE = "byte_bpe_50k.json"
# Contractions, letters, digits, other signs, white space: the split of byte-level vocabularies.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PREFIX = 3  # bytes by which the longest token from a place on is looked up
CACHE_WORDS = 100_000
CACHE_ARCS = 200_000


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable Latin-1 ones for themselves, the rest from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """The automaton over tokens, built by one merge gadget after another.

    Its states are the start, which has an arc for every token, and one state
    for each token, entered by reading it.  The gadget of a merge (u, v) takes
    the arc v from the state of u.  The new token uv gets an arc wherever u has
    one, and its state begins as a copy of that of v.  A merge whose v cannot
    follow u any more never applies and adds nothing.

    A gadget is stored as its step number and the arc it takes away, instead
    of as copied rows of a table with a column for every token; ``has_arc``
    reads a transition off the gadgets once and keeps it.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int] | None = None):
        self.special = special or {}
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.labels = {i: token for token, i in vocabulary.items()} | {i: s.encode() for s, i in self.special.items()}
        self.ids = {bytes([b]): vocabulary[bytes([b])] for b in range(256) if bytes([b]) in vocabulary}
        self.step = dict.fromkeys(self.ids.values(), 0)
        self.parts: dict[int, tuple[int, int]] = {}
        self.taken: dict[tuple[int, int], int] = {}
        self.steps = len(merges)
        for step, (u, v) in enumerate(merges, 1):
            self._add_gadget(step, u, v, vocabulary[u + v])
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            self.reach[token[:PREFIX]] = max(len(token), self.reach.get(token[:PREFIX], PREFIX))
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _add_gadget(self, step: int, left: bytes, right: bytes, token: int) -> None:
        if left + right in self.ids:
            raise ValueError(f"two merges make the token {left + right!r}")
        u, v = self.ids.get(left), self.ids.get(right)
        if u is not None and v is not None and self.has_arc(u, v):
            self.ids[left + right], self.step[token], self.parts[token] = token, step, (u, v)
            self.taken[u, v] = step

    def has_arc(self, state: int, token: int) -> bool:
        """Whether the state entered by the token ``state`` has an arc for ``token``.

        The younger of the two got its arcs from an older one when its gadget
        was added: the token from its left part, the state from its right
        part.  Going back in time, no gadget may have taken the arc away.
        """
        now = self.steps
        while True:
            if self.taken.get((state, token), now + 1) <= now:
                return False
            if self.step[state] > self.step[token]:
                now, state = min(now, self.step[state] - 1), self.parts[state][1]
            elif token in self.parts:
                now, token = min(now, self.step[token]), self.parts[token][0]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """The accepted path of a word.

        Arcs are tried from the longest down, and a dead end is left by the
        next shorter arc of the step before.  As only one path leads to each
        place in a word, no place is entered twice.
        """
        known, arcs, path, starts = self.ids, self.arcs, [], []
        start, end = 0, len(word)
        while end:
            token = known.get(word[start:end])
            if token is not None:
                fits = not path or arcs.get((path[-1], token))
                if fits is None:
                    if len(arcs) >= CACHE_ARCS:
                        arcs.clear()
                    fits = arcs[path[-1], token] = self.has_arc(path[-1], token)
                if fits:
                    path.append(token)
                    if end == len(word):
                        return path
                    starts.append(start)
                    start = end
                    end = min(len(word), start + self.reach.get(word[start : start + PREFIX], PREFIX)) + 1
            end -= 1
            while end == start and path:
                path.pop()
                end, start = start - 1, starts.pop()
        raise ValueError(f"the vocabulary lacks a byte of {word!r}")

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self.split:
            return self._encode_plain(text)
        parts, at = [], 0
        for found in self.split.finditer(text):
            parts += self._encode_plain(text[at : found.start()]), np.uint32(self.special[found[0]]).astype("<u4").tobytes()
            at = found.end()
        return b"".join([*parts, self._encode_plain(text[at:] if at else text)])

    def _encode_plain(self, text: str) -> bytes:
        known, parts = self.words, []
        for found in WORD.finditer(text):
            word = found[0]
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHE_WORDS:
                    known.clear()
                ids = known[word] = np.array(self.encode_word(word.encode()), "<u4").tobytes()
            parts.append(ids)
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs in turn; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def load_automaton(path: str | None = None) -> TokenAutomaton:
    """Compile a byte-level vocabulary file (JSON with ``model`` and ``added_tokens``).

    ``path`` defaults to the 50,000-merge vocabulary in the folder that
    TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        stored = json.load(file)
    added = stored.get("added_tokens") or []
    if any(t.get(flag) for t in added for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on their surroundings are not supported")
    alphabet = byte_alphabet()
    as_bytes = lambda token: bytes(alphabet[c] for c in token)
    special = {t["content"]: t["id"] for t in added}
    vocabulary = {as_bytes(t): i for t, i in stored["model"]["vocab"].items() if t not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    return TokenAutomaton(vocabulary, [(as_bytes(a), as_bytes(b)) for a, b in merges], special)


def bpe_functions(spark: SparkSession, path: str | None = None) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """(encode, decode) as column functions.

    ``encode`` maps a text to its token ids, packed as little-endian unsigned
    32-bit integers in a binary value; ``decode`` maps such a value back to the
    text.  NULL counts as the empty text, which has no tokens.  The automaton
    is compiled once and broadcast; its size is that of the vocabulary file.
    """
    bound_batches(spark)
    automaton = spark.sparkContext.broadcast(load_automaton(path))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([automaton.value.encode(t or "") for t in texts], dtype=object)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([automaton.value.decode(i or b"") for i in ids], dtype=object)

    # Spark repeats a deterministic function wherever its result is used.
    return encode.asNondeterministic(), decode


def round_trip_udf(spark: SparkSession, path: str | None = None) -> Callable[[Column], Column]:
    """A function from a text to struct(ids binary, decoded string): its tokens, and the text that these give back."""
    bound_batches(spark)
    automaton = spark.sparkContext.broadcast(load_automaton(path))

    @F.pandas_udf("ids binary, decoded string")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        ids = [automaton.value.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [automaton.value.decode(i) for i in ids]})

    return round_trip.asNondeterministic()
