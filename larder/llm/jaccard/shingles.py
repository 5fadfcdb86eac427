"""Shingle sets (hashed word n-grams) and their MinHash sketches."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from larder.llm import tokens
from larder.llm.batches import (
    to_list_array,
    to_python_strings,
    apply_in_chunks,
    positions_within_groups,
)

SKETCH_LENGTH = 128


def build_shingle_sets(
    texts: Sequence[str], ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct n-gram hashes, and the count per text.

    Texts are lower-cased and split on whitespace. A text shorter than ``ngram_size`` words yields
    a single n-gram of all its words.
    """
    words = tokens.words([text.lower() for text in texts])
    text_indices = words.owners()
    is_complete = (
        positions_within_groups(words.counts)
        >= np.minimum(words.counts, ngram_size)[text_indices] - 1
    )
    shingles = words.ngrams(ngram_size)[is_complete]
    text_indices = text_indices[is_complete]
    for text_shingles in np.split(shingles, np.flatnonzero(np.diff(text_indices)) + 1):
        text_shingles.sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_new], np.bincount(text_indices[is_new], minlength=len(texts))


def shingle_array(text: Column | str, ngram_size: int) -> Column:
    """Return the text's full shingle set as an array column."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, sizes = build_shingle_sets(to_python_strings(texts), ngram_size)
        return to_list_array(shingles.view(np.int64), sizes)

    return apply_in_chunks(text, shingle_batch, "array<long>")


def minhash_summary(text: Column | str, ngram_size: int, seed: int) -> Column:
    """Return a struct of the shingle set's 64-bit digest (``node``), ``size`` and ``sketch``.

    The sketch holds ``SKETCH_LENGTH`` 16-bit MinHash values. Two sketches match at a given
    position with probability equal to the Jaccard similarity of their sets.
    """
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=SKETCH_LENGTH, dtype=np.uint32
        )
        | 1
    )

    def summarise_batch(texts: pa.Array) -> pa.Array:
        shingles, sizes = build_shingle_sets(to_python_strings(texts), ngram_size)
        non_empty = sizes > 0
        offsets = (np.cumsum(sizes) - sizes)[non_empty]
        digests = np.zeros(len(texts), np.uint64)
        digests[non_empty] = np.add.reduceat(shingles, offsets)
        hashes32 = shingles.astype(np.uint32)
        minhashes = np.zeros((SKETCH_LENGTH, len(texts)), np.uint64)
        minhashes[:, non_empty] = [
            np.minimum.reduceat(hashes32 * m, offsets) for m in multipliers
        ]
        sketches = pack_sketches(tokens.mix_hashes(minhashes.T).astype(np.uint16))
        fields = [digests.view(np.int64), sizes, sketches]
        return pa.StructArray.from_arrays(fields, ["node", "size", "sketch"])

    return apply_in_chunks(
        text, summarise_batch, "struct<node: long, size: long, sketch: binary>"
    )


def pack_sketches(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a sketch matrix to a binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def unpack_sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize the output of :func:`pack_sketches` into a sketch matrix."""
    packed = b"".join(column.to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, np.uint16).reshape(-1, SKETCH_LENGTH)
