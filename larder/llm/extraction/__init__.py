"""Main-content extraction for web pages, using a recurrent network to label each text block."""

from larder.llm.extraction.labeller import BlockLabeller, default_labeller, train

__all__ = ["BlockLabeller", "default_labeller", "train"]
