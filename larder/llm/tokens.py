"""Vectorised tokenization and hashing of text batches, without a Python object per token."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from larder.llm.batches import positions_within_groups

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_SPACE, _LETTER, _SYMBOL = 0, 1, 2


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Tokens:
    """The ordered 64-bit token hashes of a batch of texts, and the token count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def earlier(self, lag: int) -> np.ndarray:
        """Return the hash ``lag`` positions before each token in the same text, or 0 if none."""
        shifted = np.roll(self.hashes, lag)
        pad_lengths = np.minimum(self.counts, lag)
        starts = np.cumsum(self.counts) - self.counts
        shifted[
            np.repeat(starts, pad_lengths) + positions_within_groups(pad_lengths)
        ] = 0
        return shifted

    def ngrams(self, length: int) -> np.ndarray:
        """Hash the n-gram ending at each token. N-grams are truncated at the start of a text."""
        combined = self.hashes + np.uint64(length)
        for lag in range(1, length):
            combined = combined * np.uint64(_GOLDEN) + self.earlier(lag)
        return mix_hashes(combined)


def words(texts: Sequence[str]) -> Tokens:
    """Split texts on whitespace and hash each word."""
    code_points = _code_points(texts)
    return _hash_spans(
        texts,
        code_points,
        *_find_token_spans(_classify_characters(code_points) != _SPACE)
    )


def tokenize(texts: Sequence[str], stem_length: int | None = None) -> Tokens:
    """Tokenize texts into alphanumeric runs and runs of other non-whitespace characters.

    If ``stem_length`` is set, longer runs are split into a stem of that length and a suffix.
    """
    code_points = _code_points(texts)
    starts, ends = _find_token_spans(_classify_characters(code_points))
    if stem_length is None:
        return _hash_spans(texts, code_points, starts, ends)
    tokens_per_span = 1 + (ends - starts > stem_length)
    is_suffix = positions_within_groups(tokens_per_span)
    starts = np.repeat(starts, tokens_per_span) + stem_length * is_suffix
    ends = np.repeat(ends, tokens_per_span)
    ends = np.where(is_suffix, ends, np.minimum(ends, starts + stem_length))
    subwords = _hash_spans(texts, code_points, starts, ends)
    return Tokens(subwords.hashes + is_suffix.astype(np.uint64), subwords.counts)


def _code_points(texts: Sequence[str]) -> np.ndarray:
    """Concatenate texts into one array of code points, with a space after each text."""
    return np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    conditions = [np.char.isspace(alphabet), np.char.isalnum(alphabet)]
    return (
        np.select(conditions, [_SPACE, _LETTER], _SYMBOL)
        .astype(np.int8)
        .take(code_points)
    )


def _find_token_spans(char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of one character class, except whitespace."""
    boundaries = np.flatnonzero(char_classes != np.roll(char_classes, 1))
    is_token = char_classes[boundaries[:-1]] != _SPACE
    return boundaries[:-1][is_token], boundaries[1:][is_token]


def _hash_spans(
    texts: Sequence[str], code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Tokens:
    """Compute a polynomial hash of each span using prefix sums modulo 2^64."""
    powers = np.cumprod(np.full(len(code_points), _GOLDEN, np.uint64))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(powers * (code_points + np.uint32(1)), out=prefix_sums[1:])
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(_GOLDEN, -len(code_points), 1 << 64)
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return Tokens(
        mix_hashes((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers),
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )
