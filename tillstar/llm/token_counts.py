"""Exact token counts of every prefix of a text.

Byte-pair encoding leaves a text with tokens of which each neighbouring pair
also encodes to itself. So the last token of a prefix is the one vocabulary piece
at its end that fits the last token of the rest, and its count is the rest's count
plus one. One pass over a word fills in all its prefixes; the tokens any cut of
the text would have, and the longest cut within a budget, follow without encoding
again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BLANK = "▁"
# No piece of the supported vocabularies continues over a blank, so words are counted apart.
WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
# Never part of a longer piece: what follows it is encoded as if in mid-word.
GUARD = "\n"
CACHED_WORDS = 800_000
# Longer words are rarely met again.
CACHED_LENGTH = 64


def _words(text: str) -> list[str]:
    return WORDS.findall(BLANK + text.replace(" ", BLANK))


class PrefixCounts(dict):
    """Token counts of all prefixes of a word, as 32-bit integers, worked out once per word."""

    def __init__(self, model: bytes):
        super().__init__()
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())
                  if not (self.encoder.is_control(i) or self.encoder.is_byte(i) or self.encoder.is_unknown(i))]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("the vocabulary has pieces that continue over a blank")
        # For each piece, whether it can follow a given token.
        self.follows: dict[str, dict[str, bool]] = {piece: {} for piece in pieces}
        self.begins = frozenset(piece[:n] for piece in pieces for n in range(1, len(piece) + 1))
        self.steps: dict[str, tuple[str, list]] = {}
        self.known_fits = 0
        # The word worked out last. For each of its prefixes: the token count, the last token, and the
        # longest end of it that begins a piece.
        self.latest, self.counts, self.lasts, self.open = "", [0], [""], [""]

    def _fit(self, before: str, last: str) -> bool:
        """Whether two neighbouring tokens are what their joint text encodes to."""
        if self.known_fits > CACHED_WORDS:
            self.known_fits = 0
            for known in self.follows.values():
                known.clear()
        tokens = self.encoder.encode(GUARD + before + last, out_type=str)[2:]
        self.follows[last][before] = fit = tokens == ([before, last] if before else [last])
        self.known_fits += 1
        return fit

    def _step(self, text: str) -> tuple[str, list]:
        """The longest end of ``text`` that begins a piece, and all pieces it ends with, the longest first."""
        if len(self.steps) > CACHED_WORDS:
            self.steps.clear()
        rest = text
        while rest and rest not in self.begins:
            rest = rest[1:]
        ends = (rest[n:] for n in range(len(rest)))
        self.steps[text] = found = rest, [(len(end), end, self.follows[end]) for end in ends if end in self.follows]
        return found

    def __missing__(self, word: str) -> bytes:
        steps = self.steps
        counts, lasts, opened, shared = self.counts, self.lasts, self.open, 0
        for a, b in zip(word, self.latest):
            if a != b:
                break
            shared += 1
        self.latest = word
        del counts[shared + 1:], lasts[shared + 1:], opened[shared + 1:]
        rest, end = opened[shared], shared
        for char in word[shared:]:
            text = rest + char
            rest, pieces = steps.get(text) or self._step(text)
            opened.append(rest)
            end += 1
            for size, last, follows in pieces:
                before = lasts[end - size]
                fit = follows.get(before)
                if fit or fit is None and self._fit(before, last):
                    counts.append(counts[end - size] + 1)
                    lasts.append(last)
                    break
            else:  # a character outside the vocabulary: a token for each byte, and nothing joins it
                counts.append(counts[-1] + len(char.encode()))
                lasts.append("")
        found = array("i", counts[1:]).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) > CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def learn(self, texts: Iterable[str]) -> None:
        """Work out the new words of ``texts`` in order, each from the beginning it shares with the one before."""
        new: set[str] = set()
        for text in texts:
            new.update(word for word in _words(text) if word not in self and len(word) <= CACHED_LENGTH)
        for word in sorted(new):
            self[word]

    def of_text(self, text: str) -> np.ndarray:
        """Tokens of ``text[:1]``, ``text[:2]`` and so on."""
        if not text:
            return np.empty(0, np.int32)
        words = _words(text)
        within = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        whole = within[np.cumsum(sizes) - 1]
        return (within + np.repeat(np.cumsum(whole) - whole, sizes))[1:]


@lru_cache(maxsize=1)
def _prefix_counts(model: bytes) -> PrefixCounts:
    """The counts of a model, kept between the tasks of a Python worker."""
    return PrefixCounts(model)


COUNTED = StructType([StructField("n_tokens", LongType()), StructField("chars_within", LongType())])


def token_counts(text: Column, model: str, budget: int) -> Column:
    """Struct of ``n_tokens`` and ``chars_within``, the longest prefix of ``budget`` tokens at most.

    ``model`` is the path of a sentencepiece BPE model with byte fallback, read
    where the job is started. Null and empty texts have no tokens.
    """
    data = Path(model).read_bytes()

    @F.arrow_udf(COUNTED)
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _prefix_counts(data)
        for column in texts:
            counts.learn(value.as_py() or "" for value in column)
            totals, within = [], []
            for value in column:
                prefixes = counts.of_text(value.as_py() or "")
                totals.append(int(prefixes[-1]) if len(prefixes) else 0)
                fits = np.flatnonzero(prefixes <= budget)
                within.append(int(fits[-1]) + 1 if len(fits) else 0)
            yield pa.StructArray.from_arrays(
                [pa.array(totals, pa.int64()), pa.array(within, pa.int64())], names=COUNTED.names)

    return counted(text)


def prefix_token_counts(text: Column, model: str) -> Column:
    """Array whose n-th element is the token count of the first n characters; empty for null."""
    data = Path(model).read_bytes()

    @F.arrow_udf("array<int>")
    def prefixes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _prefix_counts(data)
        for column in texts:
            counts.learn(value.as_py() or "" for value in column)
            yield pa.array([counts.of_text(value.as_py() or "") for value in column], pa.list_(pa.int32()))

    return prefixes(text)
