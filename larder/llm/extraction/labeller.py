"""Train the block labeller on a bounded sample of pages and apply it to the full dataset."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from larder.llm.batches import to_python_strings, apply_in_chunks
from larder.llm.extraction import layouts, network
from larder.llm.extraction.blocks import Page
from larder.llm.extraction.features import BlockFeatures, path_terms
from larder.llm.sampling import bounded_sample
from larder.settings import SEED
from larder.sources.folders import materialized, scratch_scope

BLOCK_SEPARATOR = "\n\n"
TRAINING_PAGES = 4000

_PAGES_PER_BATCH = 32
_PATH_TERMS = 256


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier, consisting of a tag-path vocabulary and network weights."""

    vocabulary: dict[str, int]
    weights: network.Weights

    def read(self, html: list[str]) -> list[str]:
        """Extract the main text from each HTML page."""
        pages = [Page(markup) for markup in html]
        features = BlockFeatures.of(pages, self.vocabulary)
        is_main = network.ForwardPass(self.weights, features).margins > 0
        return [
            BLOCK_SEPARATOR.join(block.text for block in compress(page.blocks, mask))
            for page, mask in zip(
                pages, np.split(is_main, np.cumsum(features.page_lengths))
            )
        ]

    def main_text(self, html: Column | str) -> Column:
        """Return a column of all main-text blocks in each page, in order, joined by blank lines.

        The result is empty if the page is null, empty or has no main text. Malformed HTML is
        parsed on a best-effort basis, and plain text is treated as a single block.
        """
        return apply_in_chunks(
            html, lambda pages: pa.array(self.read(to_python_strings(pages))), "string"
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``text`` with the main text of ``html``, preserving duplicate rows."""
        return pages.withColumn("text", self.main_text("html"))


def train(
    labelled_df: DataFrame,
    max_pages: int = TRAINING_PAGES,
    epochs: int = 6,
    seed: int = SEED,
) -> BlockLabeller:
    """Train a labeller on at most ``max_pages`` rows of ``html`` and its main ``text``.

    A block is a positive example if it matches a blank-line-delimited segment of ``text``.
    Rows with nulls and pages without text are skipped. Raises ``ValueError`` if none remain.
    """
    sample = bounded_sample(
        labelled_df.select("html", "text").dropna(), "html", max_pages
    ).toArrow()
    parsed = zip(
        map(Page, to_python_strings(sample["html"])), to_python_strings(sample["text"])
    )
    examples = [
        (page, set(text.split(BLOCK_SEPARATOR))) for page, text in parsed if page.blocks
    ]
    if not examples:
        raise ValueError("there are no labelled pages with text to learn from")

    doc_freq: Counter[str] = Counter()
    for page, _ in examples:
        signatures = {(element.tag, element.attributes) for element in page.elements}
        doc_freq.update(
            sorted(set().union(*(path_terms(*signature) for signature in signatures)))
        )
    vocabulary = {
        term: n for n, (term, _) in enumerate(doc_freq.most_common(_PATH_TERMS))
    }

    # Batch pages of similar length, since the longest page sets the number of time steps.
    examples.sort(key=lambda example: len(example[0].blocks))
    batches = []
    for start in range(0, len(examples), _PAGES_PER_BATCH):
        batch = examples[start : start + _PAGES_PER_BATCH]
        labels = [
            block.text in main_blocks
            for page, main_blocks in batch
            for block in page.blocks
        ]
        features = BlockFeatures.of([page for page, _ in batch], vocabulary)
        batches.append((features, np.array(labels, np.float32)))
    return BlockLabeller(vocabulary, network.fit(batches, epochs, seed))


def generate_synthetic_pages(spark: SparkSession, start: int, count: int) -> DataFrame:
    """Generate ``count`` rows of ``html, text`` with :mod:`layouts`, from page number ``start``."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, text = zip(*map(layouts.labelled_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "text": text})

    return spark.range(start, start + count).mapInArrow(
        generate, "html string, text string"
    )


@lru_cache(maxsize=1)
def default_labeller(spark: SparkSession) -> BlockLabeller:
    """Return a labeller trained on synthetic pages, cached for the Spark session."""
    with scratch_scope(spark):
        return train(materialized(generate_synthetic_pages(spark, 0, TRAINING_PAGES)))
