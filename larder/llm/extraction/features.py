"""Model input features for each block: tag path, words, and position in the page structure."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from larder.llm import tokens
from larder.llm.extraction.blocks import Page

WORD_BUCKETS = 1 << 16
NUM_BLOCK_FEATURES = 14

_NAME_ATTRIBUTE = re.compile(
    r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*|'[^']*|\S*)""", re.I
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_ATTRIBUTE = re.compile(
    r"(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none|aria-hidden=.true", re.I
)
_PROSE_TAGS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6".split())


def path_terms(tag: str, attributes: str) -> set[str]:
    """Extract an element's path terms: its tag, words from naming attributes, and a hidden flag."""
    names = " ".join(_NAME_ATTRIBUTE.findall(attributes))
    terms = {
        f"<{tag}>",
        *(part.lower().removesuffix("s") for part in _NAME_PART.findall(names)),
    }
    return terms | {"hidden"} if _HIDDEN_ATTRIBUTE.search(attributes) else terms


@dataclass(frozen=True)
class BlockFeatures:
    """Block features for a batch of pages, concatenated in page order."""

    page_lengths: np.ndarray
    paths: np.ndarray
    measures: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    @staticmethod
    def of(pages: Sequence[Page], vocabulary: dict[str, int]) -> "BlockFeatures":
        """Extract features. ``paths`` multi-hot encodes each block's tag path over the vocabulary."""
        mask_cache: dict[tuple[str, str], int] = {}
        n_bytes = len(vocabulary) // 8 + 1
        packed = []
        for page in pages:
            path_masks = [0]
            for parent, tag, attributes in page.elements[1:]:
                if (tag, attributes) not in mask_cache:
                    known_terms = path_terms(tag, attributes) & vocabulary.keys()
                    mask_cache[tag, attributes] = sum(
                        1 << vocabulary[term] for term in known_terms
                    )
                path_masks.append(path_masks[parent] | mask_cache[tag, attributes])
            packed += (
                path_masks[block.element].to_bytes(n_bytes, "little")
                for block in page.blocks
            )
        packed_paths = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, n_bytes)
        words = tokens.tokenize(
            [block.text.lower() for page in pages for block in page.blocks]
        )
        numeric_features = [
            row for page in pages for row in _compute_block_features(page)
        ]
        return BlockFeatures(
            page_lengths=np.array([len(page.blocks) for page in pages]),
            paths=np.unpackbits(
                packed_paths, axis=1, count=len(vocabulary), bitorder="little"
            ),
            measures=np.array(numeric_features, np.float32).reshape(
                -1, NUM_BLOCK_FEATURES
            ),
            words=(words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int32),
            word_counts=words.counts,
        )


def _unlinked_text_lengths(page: Page, containers: list[int]) -> list[float]:
    """Sum non-link text length per element, including single-block wrappers at reduced weight."""
    elements = page.elements
    block_counts = [0] * len(page.elements)
    for block in page.blocks:
        block_counts[block.element] += 1
    for idx in range(len(elements) - 1, 0, -1):
        block_counts[elements[idx].parent] += block_counts[idx]
    multi_block_ancestors = [0]
    for idx, element in enumerate(elements[1:], start=1):
        multi_block_ancestors.append(
            idx if block_counts[idx] > 1 else multi_block_ancestors[element.parent]
        )

    text_lengths = [0.0] * len(elements)
    for block, container in zip(page.blocks, containers):
        text_lengths[container] += len(block.text) - block.linked
        if multi_block_ancestors[container] != container:
            text_lengths[multi_block_ancestors[container]] += 0.9 * (
                len(block.text) - block.linked
            )
    return text_lengths


def _compute_block_features(page: Page) -> list[tuple[float, ...]]:
    """Compute text length, link density and DOM structure features for each block."""
    elements, blocks = page.elements, page.blocks
    containers = [
        elements[idx].parent if elements[idx].tag in _PROSE_TAGS else idx
        for _, idx, *_ in blocks
    ]
    text_lengths = _unlinked_text_lengths(page, containers)
    main_container = text_lengths.index(max(text_lengths))
    h1_containers = {
        idx
        for block, idx in zip(blocks, containers)
        if elements[block.element].tag == "h1"
    }

    main_proximity = [float(main_container == 0)]
    h1_proximity = [float(0 in h1_containers)]
    for idx, element in enumerate(elements[1:], start=1):
        main_proximity.append(
            1.0 if idx == main_container else 0.7 * main_proximity[element.parent]
        )
        h1_proximity.append(
            1.0 if idx in h1_containers else 0.7 * h1_proximity[element.parent]
        )

    next_steps = [block.steps_up for block in blocks[1:]] + [4]
    return [
        (
            len(block.text).bit_length() / 8,
            block.linked / len(block.text),
            block.linked > 0,
            block.text[-1] in ".!?。",
            min(block.steps_up, 4) / 2,
            min(block.steps_down, 4) / 2,
            min(next_steps_up, 4) / 2,
            text_lengths[container] / (text_lengths[main_container] + 1),
            container == main_container,
            main_proximity[container],
            main_proximity[container] > 0,
            h1_proximity[container],
            container == 0,
            container == prev_container,
        )
        for block, container, prev_container, next_steps_up in zip(
            blocks, containers, [-1, *containers], next_steps
        )
    ]
