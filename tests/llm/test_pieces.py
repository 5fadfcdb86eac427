"""SentencePiece encoding and decoding."""

import os
import random
import struct
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from larder.llm import pieces
from larder.llm.pieces import Lattice, Tokenizer, Vocabulary
from tests.llm.corpora import DOCS_SCHEMA, collect_by_id, make_edge_case_docs


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


def test_encoding_matches_sentencepiece_and_round_trips(spark, tokenizer, library):
    rng = random.Random(1)
    fragments = [*"aeinrst1é漢😀  \n\t", " " * 9, "tion", "==", "--", "<s>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [" " * 70, "a" * 5000, "=" * 333]
    encoded_df = tokenizer.encode(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    )
    rows_by_id = collect_by_id(tokenizer.decode(encoded_df))
    assert [rows_by_id[n].token_ids for n in range(len(texts))] == library.encode(texts)
    assert [rows_by_id[n].text for n in range(len(texts))] == texts


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(2)
    vocab = ["a", "b", "ab", "ba", "aa", "aab", "bab", "abba", "bbb"]
    entries = {piece: (n + 1, -rng.uniform(1, 6)) for n, piece in enumerate(vocab)}

    def iter_segmentations(word):
        if not word:
            yield []
        for piece in (piece for piece in vocab if word.startswith(piece)):
            yield from (
                [entries[piece], *rest]
                for rest in iter_segmentations(word[len(piece) :])
            )

    words = [
        "".join(letters) for n in range(1, 8) for letters in product("ab", repeat=n)
    ]
    lattice = Lattice(Vocabulary(entries, byte_ids=[], unknown_id=0, by_merges=False))
    paths = lattice.best_paths([*words, "acb"])
    ids_by_word = {word: np.frombuffer(ids, np.int32) for word, ids in paths}
    for word in words:
        best_score = max(
            sum(score for _, score in path) for path in iter_segmentations(word)
        )
        assert "".join(vocab[n - 1] for n in ids_by_word[word]) == word
        assert sum(
            entries[vocab[n - 1]][1] for n in ids_by_word[word]
        ) == pytest.approx(best_score)
    assert ids_by_word["acb"].tolist() == [1, 0, 2]


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model as a protobuf, with ``<unk>`` followed by the given pieces."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        encoded = piece.encode()
        fields = (
            bytes([0x0A, len(encoded)])
            + encoded
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, 1) for entry in scores.items()
    )


def test_unigram_encoding_matches_sentencepiece_including_ties(spark, tmp_path):
    rng = random.Random(3)
    stems = [
        "".join(letters) for n in (1, 2, 3, 4) for letters in product("abé", repeat=n)
    ]
    vocab = [
        *stems[:3],
        *rng.sample(stems, 50),
        "▁",
        *(f"▁{s}" for s in rng.sample(stems, 30)),
    ]
    # Use synthetic integer scores so that many paths tie.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_unigram_model({piece: -rng.randint(2, 7) for piece in vocab})
    )
    tokenizer = Tokenizer.load(str(path))
    reference = SentencePieceProcessor(model_file=str(path))
    assert not tokenizer.vocabulary.by_merges

    texts = [
        "".join(rng.choices("aaabbbééé  z漢", k=rng.randint(0, 80)))
        for _ in range(1500)
    ]
    encoded_df = tokenizer.encode(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    )
    rows_by_id = collect_by_id(tokenizer.decode(encoded_df))
    expected = reference.encode(texts)
    assert [rows_by_id[n].token_ids for n in range(len(texts))] == expected
    assert [rows_by_id[n].text for n in range(len(texts))] == [
        reference.decode(ids) for ids in expected
    ]


def test_shared_prefix_is_searched_once(tokenizer):
    lattice = Lattice(tokenizer.vocabulary)
    list(lattice.best_paths(["▁interest", "▁internal", "▁inter", "▁internet"]))
    cache_info = lattice._arcs.cache_info()
    assert cache_info.hits + cache_info.misses == len("▁inter" + "est" + "nal" + "et")


def test_edge_case_docs_round_trip(spark, tokenizer, library):
    encoded_df = tokenizer.encode(make_edge_case_docs(spark, "token_ids"))
    rows = encoded_df.withColumn("back", tokenizer.text("token_ids")).collect()
    assert len(rows) == 9
    for row in rows:
        assert (row.token_ids, row.back) == (
            library.encode(row.text or ""),
            row.text or "",
        )
    assert tokenizer.decode(encoded_df.limit(0)).collect() == []


def test_decode_handles_null_control_and_invalid_ids(spark, tokenizer):
    cases = [(0, None), (1, [1, 272, 2]), (2, [272, None, 99_999, -1]), (3, [3 + 0xC3])]
    encoded_df = spark.createDataFrame(cases, "doc_id int, token_ids array<int>")
    rows_by_id = collect_by_id(tokenizer.decode(encoded_df))
    assert [rows_by_id[n].text for n in range(4)] == [
        "",
        "the",
        "the ⁇  ⁇  ⁇ ",
        "\ufffd",
    ]
