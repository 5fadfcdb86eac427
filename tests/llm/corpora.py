"""Small synthetic corpora for testing the corpus operators."""

import random

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ñe ré".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES[:5]]
]


def words(seed, num_words: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    return random.Random(seed).choices(_VOCABULARY, k=num_words)


def prose(seed, num_words: int = 60) -> str:
    """Generate one line of synthetic text."""
    return " ".join(words(seed, num_words))


def make_edge_case_docs(spark, *extra_columns: str):
    """Create null, blank, very long and duplicate documents, with the given extra columns."""
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "ß 😀 \x00 漢字",
        prose("long", 120_000),
        prose("twice"),
    ]
    rows = [*enumerate(texts), (6, prose("twice")), (None, prose("no id"))]
    extra_schema = "".join(f", {name} string" for name in extra_columns)
    return spark.createDataFrame(
        [(*row, *["x"] * len(extra_columns)) for row in rows],
        DOCS_SCHEMA + extra_schema,
    )


def collect_by_id(df, id_column: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by ``id_column``."""
    return {row[id_column]: row for row in df.collect()}


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return any(
        node in get_physical_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
