"""Candidate generation for set similarity joins using Chosen Path (Christiani et al., 2018).

Each bucket samples sketch positions and splits into one child per token found at those
positions. It samples 1 / threshold positions on average, so a pair at the threshold is expected
to share one child, while less similar pairs are quickly separated. Small buckets are searched by
brute force. Independent runs are repeated until the target recall is reached.

Splitting cannot shrink a dense cluster of near-duplicates. Sets with high average similarity to
their bucket therefore exit the recursion and are linked to a single hub, along with every set
that could be similar to one of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import positions_within_groups
from larder.llm.jaccard.components import local_roots
from larder.llm.jaccard.shingles import SKETCH_LENGTH, pack_sketches, unpack_sketches
from larder.llm.tokens import mix_hashes
from larder.session import spread
from larder.sources.folders import materialized

_LEVELS_PER_SHUFFLE = 3
_EXPECTED_DEPTH = 3 * _LEVELS_PER_SHUFFLE
_ROWS_PER_GROUP = 2_000
# Still verify pairs whose sketch agreement is up to this many standard errors below the threshold.
_SKETCH_MARGIN_STD_ERRORS = 3.5
# Dense cluster cutoffs: minimum mean agreement with the bucket (as a fraction of the threshold)
# and minimum size (as a fraction of the bucket).
_CROWD_LIKENESS, _CROWD_SHARE = 0.9, 0.25

_STEP_OUTPUT_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "path": pa.int64(), "sketch": pa.binary()}
)


@dataclass(frozen=True)
class ChosenPath:
    """Search for pairs with similarity >= ``threshold``, each found with probability ``recall``."""

    threshold: float
    recall: float
    bucket_size: int
    seed: int

    def survival(self, depth: int) -> np.ndarray:
        """Return the probability that one run finds a pair at ``depth``.

        The result is indexed by the number of matching sketch positions.
        """
        agreement = np.arange(SKETCH_LENGTH + 1) / SKETCH_LENGTH
        num_samples, p_extra_sample = divmod(1 / self.threshold, 1)
        p_survive = (agreement >= self._least_agreement).astype(float)
        for _ in range(depth):
            p_miss = 1 - agreement * p_survive
            p_survive = 1 - p_miss**num_samples * (
                1 - p_extra_sample + p_extra_sample * p_miss
            )
        return p_survive

    @property
    def _least_agreement(self) -> float:
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / SKETCH_LENGTH)
        return self.threshold - _SKETCH_MARGIN_STD_ERRORS * std_error

    def runs_needed(self, p_miss: np.ndarray) -> int:
        """Return how many more runs achieve the target recall for a pair at the threshold."""
        n, p = SKETCH_LENGTH, self.threshold
        pmf = np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        p_miss_per_run = 1 - self.survival(_EXPECTED_DEPTH)
        max_recall = pmf @ (p_miss_per_run < 1)
        if not 0 < self.recall < max_recall:
            raise ValueError(f"the recall must lie between 0 and {max_recall:.4f}")
        num_runs = 0
        while pmf @ (p_miss * p_miss_per_run**num_runs) > 1 - self.recall:
            num_runs += 1
        return num_runs

    def first_buckets(self, sets: pa.RecordBatch, runs: range) -> pa.RecordBatch:
        """Return each run's initial bucket assignments as ``node, path`` rows."""
        roots = mix_hashes(
            mix_hashes(np.array(runs, np.uint64) + 1) + np.uint64(self.seed)
        )
        rows = np.arange(len(sets)).repeat(len(roots))
        sketches = unpack_sketches(sets["sketch"])
        rows, paths = self._descend(rows, np.tile(roots, len(sets)), sketches)
        return pa.record_batch({"node": sets["node"].take(rows), "path": paths})

    def _descend(
        self, rows: np.ndarray, paths: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand rows and paths by ``_LEVELS_PER_SHUFFLE`` levels.

        The sampled positions depend only on the path.
        """
        for _ in range(_LEVELS_PER_SHUFFLE):
            num_samples = (1 / self.threshold + mix_hashes(paths) / 2.0**64).astype(
                np.int64
            )
            rows = rows.repeat(num_samples)
            hashes = mix_hashes(
                paths.repeat(num_samples)
                + (positions_within_groups(num_samples) + 1).view(np.uint64)
            )
            paths = mix_hashes(
                hashes + sketches[rows, hashes % np.uint64(SKETCH_LENGTH)]
            )
        return rows, paths.view(np.int64)

    def search_parts(self, members: pa.Table) -> pa.Table:
        """Run one search step on each sub-bucket.

        Output rows with ``other`` are candidate links; rows with ``path`` feed the next step.
        """
        members = members.sort_by([("part", "ascending"), ("node", "ascending")])
        nodes, parts, hubs = (
            members[name].to_numpy() for name in ("node", "part", "hub")
        )
        sketches = unpack_sketches(members["sketch"])
        is_large = members["members"].to_numpy() > self.bucket_size
        targets = nodes[self._brute_force(np.flatnonzero(~is_large), parts, sketches)]

        large_rows = np.flatnonzero(is_large)
        should_recurse = is_large.copy()
        for rows in np.split(
            large_rows, np.flatnonzero(np.diff(parts[large_rows])) + 1
        ):
            similarity = _mean_agreement(sketches[rows])
            in_cluster = similarity >= _CROWD_LIKENESS * self.threshold
            if in_cluster.any():
                candidates = rows[
                    similarity
                    >= _CROWD_LIKENESS * self.threshold - (1 - self.threshold)
                ]
                targets[candidates] = hubs[candidates]
                should_recurse[rows[in_cluster]] = in_cluster.mean() < _CROWD_SHARE

        paths = members["path"].to_numpy().view(np.uint64)
        rows, paths = self._descend(
            np.flatnonzero(should_recurse), paths[should_recurse], sketches
        )
        links = pa.table({"node": nodes, "other": targets}).filter(nodes != targets)
        children = {
            "node": nodes[rows],
            "path": paths,
            "sketch": pack_sketches(sketches[rows]),
        }
        tables = [_STEP_OUTPUT_SCHEMA.empty_table(), links, pa.table(children)]
        return pa.concat_tables(tables, promote_options="default")

    def _brute_force(
        self, rows: np.ndarray, parts: np.ndarray, sketches: np.ndarray
    ) -> np.ndarray:
        """Map each row to the first row in its bucket reachable through similar sketches."""
        roots, offset = np.arange(len(parts)), 1
        max_offsets = np.searchsorted(parts, parts, side="right") - roots - 1
        while len(rows := rows[max_offsets[rows] >= offset]):
            unmerged_rows = rows[roots[rows] != roots[rows + offset]]
            agreement = (
                sketches[unmerged_rows] == sketches[unmerged_rows + offset]
            ).mean(axis=1)
            matches = unmerged_rows[agreement >= self._least_agreement]
            roots = local_roots(len(roots), roots[matches], roots[matches + offset])[
                roots
            ]
            offset += 1
        return roots


def find_candidate_links(sets: DataFrame, search: ChosenPath) -> DataFrame:
    """Return candidate edges ``node, other`` between similar sets, given ``node, sketch`` rows.

    The edges connect each group of candidates without enumerating all of its pairs.
    """
    links, num_runs = [], 0
    p_miss = np.ones(SKETCH_LENGTH + 1)
    while extra_runs := search.runs_needed(p_miss):
        step_links = _run_searches(
            sets.select("node", "sketch"),
            search,
            range(num_runs, num_runs + extra_runs),
        )
        p_miss *= (
            1 - search.survival(len(step_links) * _LEVELS_PER_SHUFFLE)
        ) ** extra_runs
        links = links + step_links
        num_runs = num_runs + extra_runs
    return reduce(lambda acc, df: acc.union(df), links)


def _run_searches(sets: DataFrame, search: ChosenPath, runs: range) -> list[DataFrame]:
    """Execute a batch of runs until no buckets remain, and return the links from each step."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (search.first_buckets(batch, runs) for batch in batches)

    # Most sets start out only in singleton buckets, so drop those before joining the sketches.
    members, row_count = _drop_singleton_buckets(
        sets.mapInArrow(assign_buckets, "node long, path long")
    )
    members = members.join(sets, "node")
    links = []
    while row_count or not links:
        step_df = materialized(_search_buckets(members, row_count, search))
        links.append(step_df.filter(F.col("other").isNotNull()).select("node", "other"))
        members, row_count = _drop_singleton_buckets(
            step_df.filter(F.col("path").isNotNull()).drop("other")
        )
    return links


def _search_buckets(
    members: DataFrame, row_count: int, search: ChosenPath
) -> DataFrame:
    """Search all buckets, salting large ones into sub-buckets that are each a random sample."""

    def search_group(rows: pa.Table) -> pa.Table:
        return search.search_parts(rows)

    num_parts = F.ceil(F.col("members") / search.bucket_size)
    group_key = F.pmod(F.xxhash64("part"), F.lit(row_count // _ROWS_PER_GROUP + 1))
    salted_df = members.withColumn(
        "part", F.xxhash64("path", F.pmod("node", num_parts))
    )
    groups = spread(salted_df.withColumn("group", group_key), ["group"]).groupBy(
        "group"
    )
    return groups.applyInArrow(
        search_group, "node long, other long, path long, sketch binary"
    )


def _drop_singleton_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return rows in non-singleton buckets, with ``members`` and ``hub`` added, and their count."""
    buckets = members.groupBy("path").agg(
        F.count("*").alias("members"), F.min("node").alias("hub")
    )
    non_singletons = materialized(buckets.filter("members > 1"))
    return (
        members.join(non_singletons, "path"),
        non_singletons.agg(F.sum("members")).first()[0] or 0,
    )


def _mean_agreement(sketches: np.ndarray) -> np.ndarray:
    """Return each sketch's fraction of matching positions, averaged over all other sketches."""
    keys = sketches.astype(np.int32) * SKETCH_LENGTH + np.arange(
        SKETCH_LENGTH, dtype=np.int32
    )
    _, inverse, counts = np.unique(
        keys.ravel(), return_inverse=True, return_counts=True
    )
    return (counts[inverse] - 1).reshape(keys.shape).mean(axis=1) / max(
        len(sketches) - 1, 1
    )
