"""SentencePiece encoding and decoding, using a Viterbi search that reuses common word prefixes.

Each task splits its normalised texts into words with boundary markers, sorts the distinct
uncached words, and traverses their implicit trie depth first. Forward scores for the current
branch are kept on a stack, so each prefix is searched once however many words share it.

A unigram model selects the highest-scoring path. In a BPE model the scores are merge ranks, and a
path is the model's encoding if and only if applying the merges reproduces every pair of adjacent
pieces. Restricting the search to those transitions yields the same ids as the merge algorithm.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from larder.llm.batches import (
    CHUNK_SIZE,
    to_list_array,
    to_python_strings,
    apply_in_chunks,
    apply_in_chunks_with_state,
)

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 400_000
_STEP_CACHE_SIZE = 1 << 17

# A lattice arc: (piece, length, score, token ids packed as int32).
_Arc = tuple[str, int, float, bytes]


@dataclass(frozen=True)
class Vocabulary:
    """The id and score of each piece, plus fallback ids for out-of-vocabulary characters."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown_id: int
    by_merges: bool


class Lattice:
    """Viterbi search for the best segmentation of words into pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        self._beginnings = {
            piece[:n] for piece in self._scores for n in range(1, len(piece) + 1)
        }
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._arcs = lru_cache(_STEP_CACHE_SIZE)(self._arcs_ending)
        self._allowed = lru_cache(_STEP_CACHE_SIZE)(self._survives_merging)

    def best_paths(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its ids packed as int32. Ties prefer the longer final piece."""
        is_bpe = self._vocabulary.by_merges
        get_arcs = self._arcs
        is_valid_pair = self._allowed
        # One node per prefix: (matchable suffix, forward score, last piece, ids, parent).
        stack = [("", 0.0, "", b"", None)]
        previous_word = ""
        for word in sorted(words):
            prefix_length = len(os.path.commonprefix((previous_word, word)))
            del stack[prefix_length + 1 :]
            for char in word[prefix_length:]:
                suffix, arcs = get_arcs(stack[-1][0] + char)
                best = None
                for piece, length, score, ids in arcs:
                    parent = stack[-length]
                    if is_bpe and not is_valid_pair(parent[2], piece):
                        continue
                    if best is None or parent[1] + score > best[1]:
                        best = (suffix, parent[1] + score, piece, ids, parent)
                    if is_bpe:
                        break
                stack.append(best)
            node, reversed_ids = stack[-1], []
            while node:
                reversed_ids.append(node[3])
                node = node[4]
            yield word, b"".join(reversed(reversed_ids))
            previous_word = word

    def _arcs_ending(self, text: str) -> tuple[str, list[_Arc]]:
        """Return the longest suffix that is a prefix of a piece, and the arcs that end the text.

        Arcs are ordered longest first.
        """
        vocabulary = self._vocabulary
        suffixes = [text[start:] for start in range(len(text))]
        matches = [
            (suffix, *vocabulary.pieces[suffix])
            for suffix in suffixes
            if suffix in vocabulary.pieces
        ]
        if text[-1] not in vocabulary.pieces:
            fallback_ids = vocabulary.byte_ids and [
                vocabulary.byte_ids[b] for b in text[-1].encode()
            ]
            matches.append(
                (text[-1], fallback_ids or vocabulary.unknown_id, self._unknown_score)
            )
        longest_suffix = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        return longest_suffix, [
            (piece, len(piece), score, np.array(ids, np.int32).tobytes())
            for piece, ids, score in matches
        ]

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` reproduces the same pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            ranks = [self._scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
            if (best_rank := max(ranks)) == -np.inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


@dataclass(frozen=True)
class Tokenizer:
    """A unigram or BPE tokenizer. Uses sentencepiece only to load the model and normalise text."""

    model: bytes
    vocabulary: Vocabulary
    surfaces: pa.Array
    marks_first_word: bool

    @staticmethod
    def load(path: str | None = None) -> "Tokenizer":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = SentencePieceProcessor(model_file=path)
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    pieces[piece] = piece_id, processor.get_score(piece_id)
        ids_by_byte = [byte_ids[value] for value in sorted(byte_ids)]
        return Tokenizer(
            model=processor.serialized_model_proto(),
            vocabulary=Vocabulary(
                pieces, ids_by_byte, processor.unk_id(), not _is_unigram(processor)
            ),
            surfaces=pa.array(surfaces),
            marks_first_word=processor.normalize("a").startswith(WORD_BOUNDARY_MARKER),
        )

    def ids(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text gives no ids."""
        return apply_in_chunks_with_state(
            text, lambda: _Encoder(self), "array<int>", 2 * CHUNK_SIZE
        )

    def text(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array decodes to an empty string.

        Null or out-of-range ids decode as the unknown piece, and invalid UTF-8 as U+FFFD. As is
        standard in SentencePiece, a word boundary marker in the original text decodes as a space.
        """
        surfaces = self.surfaces
        unknown_id = self.vocabulary.unknown_id
        dummy_prefix = " " if self.marks_first_word else ""

        def decode_chunk(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            flat_ids = np.where(
                (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, unknown_id
            )
            parts = to_list_array(
                surfaces.take(flat_ids),
                id_lists.value_lengths().fill_null(0).to_numpy(),
            )
            texts = to_python_strings(pc.binary_join(parts, b""))
            return pa.array(
                [text.removeprefix(dummy_prefix) for text in texts], pa.string()
            )

        return apply_in_chunks(ids, decode_chunk, "string")

    def encode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``token_ids`` by encoding ``text`` with :meth:`ids`. All rows are
        preserved, including duplicates."""
        return df.withColumn("token_ids", self.ids("text"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``text`` by decoding ``token_ids`` with :meth:`text`."""
        return df.withColumn("text", self.text("token_ids"))


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class _Encoder:
    """A per-task encoder with a bounded cache of word encodings."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = SentencePieceProcessor(model_proto=tokenizer.model).normalize
        self._lattice = Lattice(tokenizer.vocabulary)
        self._unknown_id = tokenizer.vocabulary.unknown_id
        self._known: dict[str, bytes] = {}
        char_bigrams = {
            pair for piece in tokenizer.vocabulary.pieces for pair in pairwise(piece)
        }
        code_points = np.array(
            [[ord(a), ord(b)] for a, b in char_bigrams], int
        ).reshape(-1, 2)
        alphabet = np.unique(code_points)
        self._letters = np.zeros(0x110000, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joinable = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._joinable[tuple(self._letters[code_points].T)] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._marked_words(
            list(map(self._normalize, to_python_strings(texts)))
        )
        dict_array = words.dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache = self._known
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        cache.update(
            self._lattice.best_paths(
                [word for word in unique_words if word not in cache]
            )
        )

        paths = [cache[word] for word in unique_words]
        lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // 4
        ids_by_word = to_list_array(
            np.frombuffer(b"".join(paths), np.int32), lengths
        ).take(dict_array.indices)
        return self._by_text(
            ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[text_offsets]
        )

    def _marked_words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts between any two characters that are never adjacent within a piece.

        Return the resulting words and each text's offset into them.
        """
        joined = "".join(texts)
        char_ids = self._letters.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            char_ids[:-1] * len(self._joinable) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        encoded = f"{joined} ".encode()
        char_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
        buffers = [None, pa.py_buffer(char_offsets[boundaries]), pa.py_buffer(encoded)]
        words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        return words, np.searchsorted(boundaries, text_offsets)

    def _by_text(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Group ids into one list per text, collapsing consecutive unknown ids into one."""
        unknown_indices = np.flatnonzero(ids == self._unknown_id)
        duplicates = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return to_list_array(
            np.delete(ids, duplicates),
            np.diff(offsets - np.searchsorted(duplicates, offsets)),
        )
