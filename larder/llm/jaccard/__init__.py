"""A similarity self-join of documents on the Jaccard similarity of their word n-grams."""

from larder.llm.jaccard.join import one_per_class, similarity_classes

__all__ = ["one_per_class", "similarity_classes"]
