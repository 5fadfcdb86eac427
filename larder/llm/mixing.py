"""Mix sources to target weights, in blocks of words, using only Spark SQL functions.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples how many of its slots go to each source. The distribution is
   multinomial, conditioned on every source getting exactly its quota overall; unconstrained
   sampling would miss small targets and exceed the epoch limit.
3. A source's slots, in shard order, are mapped to blocks by a new permutation for each epoch, so
   blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks by index.

These steps shuffle only word counts and offsets. Text is joined in once, on demand.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.expressions import let
from larder.operators.ordering import with_row_number, top_n_per_group
from larder.settings import SEED
from larder.sources.folders import materialized

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE = _WORD + r"[\x20\x09-\x0D]*"

# Stripes (sub-partitions) per source for running totals, so no task processes a whole source.
_STRIPES = 4096
_SLOTS_PER_ROW = 4096
_SHUFFLE_STEPS = 40


@dataclass(frozen=True)
class Mix:
    """A sampling plan that maps document spans to output shards and slots.

    ``targets`` has ``source, source_size, target``. ``spans`` has one row per document span in
    the mix: ``shard, slot, source, epoch``, its ``position`` in the slot's block, the
    ``document``, its zero-based ``first_word`` offset and its length in ``words``.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    spans: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for every document."""
        sampled_counts = self.spans.groupBy("document").agg(
            F.sum("words").alias("taken")
        )
        return (
            self.sizes.join(self.targets.drop("source"), "stream")
            .join(sampled_counts, "document", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)))
            .select(
                "document.doc_id", "size", "source_size", "target", "taken", "source"
            )
        )

    def blocks(self) -> DataFrame:
        """Return one row per output block: ``shard, slot, source`` and the block's ``words``."""
        spans = self.spans.groupBy("document").agg(
            F.collect_list(F.struct("*")).alias("spans")
        )

        def extract_spans(words: Column) -> Column:
            return F.transform(
                "spans", lambda span: span.withField("words", _slice_span(words, span))
            )

        words = F.regexp_extract_all("row.text", F.lit(_WORD), 0)
        sorted_spans = F.sort_array(F.collect_list(F.struct("position", "words")))
        return (
            self._with_rows(spans)
            .select(F.inline(let(words, extract_spans)))
            .groupBy("shard", "slot", "source")
            .agg(F.flatten(sorted_spans["words"]).alias("words"))
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the sampled text."""
        epoch_spans = self.spans.groupBy("document", "epoch").agg(
            (F.sum("words") == F.max("size")).alias("is_whole"),
            F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias(
                "spans"
            ),
        )

        def build_excerpt(words: Column) -> Column:
            return F.array_join(
                F.flatten(F.transform("spans", lambda s: _slice_span(words, s))), ""
            )

        words = F.regexp_extract_all("row.text", F.lit(_WORD_AND_SPACE), 0)
        text = F.when(F.col("is_whole"), F.col("row.text")).otherwise(
            let(words, build_excerpt)
        )
        sampled = self._with_rows(epoch_spans).select(
            F.col("row").withField("text", text).alias("row")
        )
        return sampled.select("row.*")

    def _with_rows(self, spans: DataFrame) -> DataFrame:
        keyed_docs = self.docs.select(
            _document_key().alias("document"), F.struct("*").alias("row")
        )
        tiebreaker = F.to_json(F.col("row").dropFields("text"))
        return top_n_per_group(keyed_docs, ["document"], [tiebreaker], 1, "copy").join(
            spans, "document"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = SEED,
) -> Mix:
    """Plan a mix of ``share`` times the total word count of ``docs`` (``doc_id, source, text``).

    The word budget is allocated by ``weights`` (``source, weight``). Each source is capped at
    ``max_epochs`` times its size; the excess is redistributed, or dropped if all are capped.
    Each source meets its target to the nearest word. All blocks have ``block_words`` words,
    except where a source or its target ends. The mix is deterministic for a given input and seed.

    Null sources and ids are treated as regular values. Null or empty texts and sources without a
    positive weight are not sampled; if a source has several weights, the largest is used. Rows are
    deduplicated on id, source and text. Other columns, regardless of name, are only passed
    through by :meth:`Mix.documents`. Empty input gives an empty mix.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sizes = materialized(
        docs.select(
            _document_key().alias("document"),
            "source",
            _source_key().alias("stream"),
            word_count.alias("size"),
        ).distinct()
    )
    targets = _compute_source_targets(sizes, weights, share, max_epochs)
    slots = _assign_blocks_to_slots(
        _allocate_shard_slots(targets, block_words, shard_blocks, seed),
        block_words,
        seed,
    )
    # Force a sort-merge join: the planner uses the slots' pre-explode size and would broadcast.
    spans = (
        _pack_into_blocks(sizes, block_words, seed)
        .join(slots.hint("merge"), ["stream", "block"])
        .withColumn("words", F.least("words", F.col("length") - F.col("position")))
        .filter(F.col("words") > 0)
        .drop("stream", "block", "length")
    )
    return Mix(docs, sizes, targets, spans)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``pattern`` over sources (code point order, null last)."""
    sources = with_row_number(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "n", 0
    )
    weight = F.array(*(F.lit(float(value)) for value in pattern))[
        F.col("n") % len(pattern)
    ]
    return sources.select("source", weight.alias("weight"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a pseudorandom permutation of 0 to size - 1, using swap-or-not (Hoang et al., 2012)."""

    def apply_round(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - current, size)
        should_swap = F.xxhash64(key, round_number, F.greatest(current, partner)) < 0
        return F.when(should_swap, partner).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_STEPS)), index.cast("long"), apply_round
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64(_source_key(), "text").alias("content"))


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _slice_span(words: Column, span: Column) -> Column:
    return F.slice(
        words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_start_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    stripe: Column,
    order_col: str,
    size_col: str,
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` within each group.

    Rows are ordered by ``stripe`` and then by ``order_col``.
    """

    def prefix_sum(*keys: str, by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(size_col).over(window) - F.col(size_col)

    df = df.withColumn("stripe", stripe)
    partition_cols = [*group_cols, "stripe"]
    stripe_totals = df.groupBy(*partition_cols).agg(F.sum(size_col).alias(size_col))
    return (
        df.withColumn("start", prefix_sum(*partition_cols, by=order_col))
        .join(
            stripe_totals.select(
                *partition_cols, prefix_sum(*group_cols, by="stripe").alias("carried")
            ),
            partition_cols,
        )
        .withColumn("start", F.col("start") + F.col("carried"))
        .drop("stripe", "carried")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the uncapped sources cover the remaining budget.
    """
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    valid_weights = valid_weights.groupBy(_source_key().alias("stream")).agg(
        F.max(weight).alias("weight")
    )
    sources = materialized(
        sizes.groupBy("stream", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(valid_weights, "stream", "left")
        .fillna({"weight": 0.0})
    )
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _pack_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document span in a block."""
    stripe = F.pmod(F.xxhash64("document", F.lit(seed)), F.lit(_STRIPES))
    doc_offsets = _with_start_offsets(
        sizes.filter("size > 0"), ["stream"], stripe, "document", "size"
    )
    start = F.col("start")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    span_cols = {
        "position": span_start - block_start,
        "first_word": span_start - start,
        "words": F.least(end, block_start + block_words) - span_start,
    }
    return (
        doc_offsets.withColumn("block", F.explode(blocks))
        .withColumns(span_cols)
        .drop("start")
    )


def _allocate_shard_slots(
    targets: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Randomly distribute each source's slot quota, returning counts per shard and source."""

    def count_blocks(word_count: Column) -> Column:
        return _integer_divide(word_count + (block_words - 1), block_words)

    size = F.col("source_size")
    target_words = F.col("wanted")
    quota = _integer_divide(target_words, size) * count_blocks(size) + count_blocks(
        target_words % size
    )
    quotas = (
        targets.select(
            "stream", "source_size", F.round("target").cast("long").alias("wanted")
        )
        .filter(target_words > 0)
        .withColumns({"epoch_blocks": count_blocks(size), "quota": quota})
    )
    total_slots = quotas.agg(F.sum("quota")).first()[0] or 1
    stripe = F.pmod(F.xxhash64("stream"), F.lit(_STRIPES))
    last_slot = F.col("start") + F.col("quota") - 1
    slot_ids = F.sequence(
        "first", F.least(F.col("first") + (_SLOTS_PER_ROW - 1), last_slot)
    )
    shard = _integer_divide(
        permute_index(F.col("ticket"), F.lit(total_slots), F.lit(seed)), shard_blocks
    )
    return materialized(
        _with_start_offsets(quotas, [], stripe, "stream", "quota")
        .withColumn(
            "first", F.explode(F.sequence("start", last_slot, F.lit(_SLOTS_PER_ROW)))
        )
        .repartition(targets.sparkSession.sparkContext.defaultParallelism, "first")
        .withColumn("ticket", F.explode(slot_ids))
        .groupBy(
            shard.alias("shard"), "stream", "source_size", "wanted", "epoch_blocks"
        )
        .count()
    )


def _assign_blocks_to_slots(
    slot_counts: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a block to each slot, returning ``shard, slot, stream, epoch, block, length``."""
    size = F.col("source_size")
    epoch_offset = F.col("turn")
    epoch = F.col("epoch")
    sample_indices = F.sequence("start", F.col("start") + F.col("count") - 1)
    # A source's partial block stays last in each epoch, so all earlier offsets hold full blocks.
    n_full_blocks = _integer_divide(size, block_words)
    block = F.when(
        epoch_offset < n_full_blocks,
        permute_index(epoch_offset, n_full_blocks, F.col("key")),
    ).otherwise(epoch_offset)
    remaining_words = (
        F.least(size, F.col("wanted") - epoch * size) - epoch_offset * block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "draw"), "stream", "draw"
    )
    return (
        _with_start_offsets(
            slot_counts,
            ["stream"],
            _integer_divide(F.col("shard"), _STRIPES),
            "shard",
            "count",
        )
        .withColumn("draw", F.explode(sample_indices))
        .withColumn("epoch", _integer_divide(F.col("draw"), F.col("epoch_blocks")))
        .withColumn("turn", F.col("draw") % F.col("epoch_blocks"))
        .withColumn("key", F.xxhash64("stream", "epoch", F.lit(seed)))
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "stream",
            "epoch",
            block.alias("block"),
            F.least(remaining_words, F.lit(block_words)).alias("length"),
        )
    )
