"""Group near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact Jaccard verification.

The pruning is from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(VLDB 2012). Candidate pairs within a bucket are never materialized, and bucket sizes are not capped:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node in a shared bucket is compared with a single pivot (the ``home`` column): the most central node in its
   buckets. This resolves a near-duplicate cluster of any size in linear time.
3. Nodes that share a bucket but are not linked through the same pivot still need comparing. When both groups are
   large, as with pages generated from one template, each node's exclusive shingles give a guaranteed upper bound on
   its similarities. A node is only compared with the tiers of the other group where it can reach the threshold.
4. The remaining comparisons run in blocks of bounded size (the ``cell`` column). Each block compares its nodes in
   memory and returns only the links that merge two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.batches import map_texts, iter_sorted_groups
from adtally.llm.ragged import RaggedArray
from adtally.llm.tables import select_id_and_text
from adtally.llm.words import mix64, hash_shingles, split_on_whitespace
from adtally.operators.components import connected_components
from adtally.operators.lookup import join_lookup
from adtally.workspace import scratch_folder, stored

# Target weight of one side of a block. A node's weight is its text size in bytes plus a fixed overhead.
SIDE_WEIGHT = 2_000_000
NODE_WEIGHT = 4_000

# Large groups are split into this many tiers per doubling of a text's exclusive shingle count.
TIERS_PER_DOUBLING = 4

# Assigns each node to a hash partition.
PARTITION_SQL = "pmod(xxhash64(node), parts)"

SKETCH_SCHEMA = "struct<n_shingles: long, set_id: binary, signature: binary>"


class NearDuplicateMatcher:
    """Similarity criteria and recall settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. Texts are split on whitespace with A-Z lowercased, and a text with too few words is one shingle.
    LSH uses the longest bands for which a pair at the threshold is missed with at most ``miss_probability``.
    Signatures are then compared ``batch`` hashes at a time. A pair is pruned once the posterior probability that it
    reaches the threshold falls below ``miss_probability`` divided by the number of batches.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_probability: float = 1e-5,
        hashes: int = 256,
        batch: int = 32,
    ):
        if not 0 < threshold <= 1 or hashes % batch:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and batch must divide hashes"
            )
        valid_band_rows = [
            rows
            for rows in range(1, hashes + 1)
            if (1 - threshold**rows) ** (hashes // rows) <= miss_probability
        ]
        if not valid_band_rows:
            raise ValueError(
                f"{hashes} hashes are too few for this threshold and miss probability"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        self.hashes = hashes
        self.batch = batch
        self.band_rows = valid_band_rows[-1]
        self.bands = hashes // valid_band_rows[-1]
        self.seeds = mix64(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)
        self.least_matches = [
            int(
                np.argmax(
                    posterior_above(threshold, num_compared)
                    >= miss_probability * batch / hashes
                )
            )
            for num_compared in range(batch, hashes + 1, batch)
        ]

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        return hash_shingles(
            split_on_whitespace(texts).hashes(), self.shingle_words
        ).distinct()

    def listed_sets(self, texts: pa.Array) -> pa.Array:
        """Return the shingle sets as lists of signed integers, since Spark has no unsigned types."""
        shingle_sets = self.sets(texts)
        return RaggedArray(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).to_lists()

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, 128-bit digest and MinHash signature (the low 16 bits of each hash)."""
        shingle_sets = self.sets(texts)
        non_empty = shingle_sets.sizes > 0
        values = shingle_sets.values.astype(np.uint32)
        starts = shingle_sets.offsets[:-1][non_empty]
        signatures = np.zeros((len(shingle_sets), self.hashes), np.uint16)
        min_hashes = [
            np.minimum.reduceat(values * seed, starts)
            for seed in self.seeds.astype(np.uint32)
        ]
        signatures[non_empty] = np.transpose(min_hashes)
        digests = np.stack(
            [
                shingle_sets.sum(shingle_sets.values),
                shingle_sets.sum(mix64(shingle_sets.values)),
            ],
            axis=1,
        )
        row_offsets = np.arange(len(shingle_sets) + 1)
        packed = [
            RaggedArray(matrix.ravel(), row_offsets * matrix.shape[1]).to_binary()
            for matrix in (digests, signatures)
        ]
        return pa.StructArray.from_arrays(
            [shingle_sets.sizes, *packed], ["n_shingles", "set_id", "signature"]
        )

    def survivors(
        self, signatures: np.ndarray, query_idx: int, candidate_indices: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that pass Bayesian pruning against ``query_idx`` after every batch of hashes."""
        matches = np.zeros(len(candidate_indices), np.int64)
        for start, min_matches in zip(
            range(0, self.hashes, self.batch), self.least_matches
        ):
            if not len(candidate_indices):
                break
            batch = signatures[:, start : start + self.batch]
            matches += (batch[candidate_indices] == batch[query_idx]).sum(axis=1)
            candidate_indices = candidate_indices[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidate_indices


def posterior_above(threshold: float, num_compared: int) -> np.ndarray:
    """Return P(similarity >= threshold) given 0, 1, ... ``num_compared`` matching hashes, under a uniform prior.

    The posterior is a beta distribution, whose upper tail equals a binomial CDF.
    """
    trials = num_compared + 1
    return np.cumsum(
        [
            math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(trials)
        ]
    )


class ComparisonBlock:
    """An in-memory block of nodes, sorted by ``side``. Side 0 is compared with side 2, and side 1 with itself."""

    def __init__(self, matcher: NearDuplicateMatcher, rows: pa.RecordBatch):
        self.matcher, self.rows = matcher, rows
        self.signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), np.uint16
        ).reshape(len(rows), -1)
        bands = self.signatures[:, : matcher.bands * matcher.band_rows].reshape(
            len(rows), matcher.bands, -1
        )
        self.buckets = bands @ matcher.seeds[: matcher.band_rows]

    @cached_property
    def sets(self) -> RaggedArray:
        return self.matcher.sets(self.rows["text"])

    def confirmed(self, query_idx: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``query_idx`` meets the threshold."""
        query_set = self.sets[query_idx]
        candidate_sets = self.sets.take(candidate_indices)
        threshold = self.matcher.threshold
        overlap = candidate_sets.where(
            query_set.take(
                np.searchsorted(query_set, candidate_sets.values), mode="clip"
            )
            == candidate_sets.values
        ).sizes
        return candidate_indices[
            overlap * threshold.denominator
            >= (len(query_set) + candidate_sets.sizes - overlap) * threshold.numerator
        ]

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the near-duplicate links between the two sides."""
        nodes = self.rows["node"].to_pylist()
        sides = self.rows["side"].to_numpy()
        component = np.arange(len(nodes))
        right_indices = np.flatnonzero(sides >= 1)
        for query_idx in np.flatnonzero(sides <= 1):
            candidate_indices = right_indices[
                (right_indices > query_idx)
                & (component[right_indices] != component[query_idx])
            ]
            bucket_matches = candidate_indices[
                (self.buckets[candidate_indices] == self.buckets[query_idx]).any(axis=1)
            ]
            likely_matches = self.matcher.survivors(
                self.signatures, query_idx, bucket_matches
            )
            for match_idx in (
                self.confirmed(query_idx, likely_matches) if len(likely_matches) else ()
            ):
                if component[match_idx] != component[query_idx]:
                    component[component == component[match_idx]] = component[query_idx]
                    yield nodes[query_idx], nodes[match_idx]


def group_near_duplicates(
    docs: DataFrame, matcher: NearDuplicateMatcher | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it equals ``doc_id``.
    Texts that are null or have no words are never linked. Neither are rows with a null id, which are kept with a null
    component. Rows sharing an id count as one document, with the links of all its texts. Other columns are ignored.
    """
    matcher = matcher or NearDuplicateMatcher()
    texts = select_id_and_text(docs)
    sketch = map_texts(matcher.sketch, SKETCH_SCHEMA, "text")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sketches = stored(
            texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
            scratch_dir,
        )
        is_linkable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
        nodes = (
            sketches.where(is_linkable)
            .groupBy("set_id", "signature")
            .agg(F.min("doc_id").alias("node"))
        )
        members = stored(_get_bucket_members(nodes, matcher), scratch_dir)

        with_pivot = (
            texts.withColumnRenamed("doc_id", "node")
            .join(stored(_assign_pivots(members), scratch_dir), "node")
            .distinct()
        )
        candidates = with_pivot.withColumns(
            {"sketch": sketch, "size": F.octet_length("text")}
        )
        candidates = stored(
            candidates.select("*", "sketch.signature", "sketch.n_shingles").drop(
                "sketch"
            ),
            scratch_dir,
        )
        pivot_links = stored(
            _compare(_build_pivot_blocks(candidates), candidates, matcher), scratch_dir
        )
        group_pairs = stored(
            _find_group_pairs(members, _with_groups(candidates, pivot_links)),
            scratch_dir,
        )
        group_pairs = _prune_group_pairs(group_pairs, candidates, matcher, scratch_dir)
        group_pair_links = stored(
            _compare(_build_group_pair_blocks(group_pairs), candidates, matcher),
            scratch_dir,
        )
        roots = connected_components(pivot_links.union(group_pair_links))

        linkable_docs = sketches.where(is_linkable).drop("signature")
        linkable_docs = join_lookup(
            linkable_docs,
            linkable_docs.groupBy("set_id").agg(F.min("doc_id").alias("node")),
            "set_id",
        )
        grouped_docs = join_lookup(linkable_docs, roots, "node").selectExpr(
            "doc_id", "n_shingles", "nvl(root, node) AS component_id"
        )
        unlinkable_docs = sketches.where(~is_linkable).selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id"
        )
        return stored(grouped_docs.union(unlinkable_docs)).withColumn(
            "kept", F.expr("doc_id <=> component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, matcher: NearDuplicateMatcher | None = None
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by text.

    All columns are preserved, and rows with a null id are always kept.
    """
    duplicate_ids = (
        group_near_duplicates(docs, matcher).where("NOT kept").select("doc_id")
    )
    is_first_for_id = (
        F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("document.text"))
        )
        == 1
    )
    return (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.struct("*").alias("document"))
        .withColumn("first_of_id", is_first_for_id)
        .where("first_of_id")
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("document.*")
        .union(docs.where("doc_id IS NULL"))
    )


def _get_bucket_members(nodes: DataFrame, matcher: NearDuplicateMatcher) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket size (``crowd``) for LSH buckets with more than one node."""
    band_bytes = 2 * matcher.band_rows
    node_bands = nodes.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(matcher.bands - 1))).alias("band")
    )
    members = node_bands.selectExpr(
        "node",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    shared_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    return join_lookup(members, shared_buckets, "bucket", how="inner")


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Assign each node a pivot (``home``). The original of many edited copies is chosen, as it is in their largest buckets."""
    centrality = members.groupBy("node").agg(F.sum("crowd").alias("centrality"))
    scored_members = join_lookup(members, centrality, "node")
    bucket_pivots = scored_members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    return (
        join_lookup(members, bucket_pivots, "bucket")
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("home"))
    )


def _count_partitions(nodes: DataFrame, *key: str) -> DataFrame:
    """Count the partitions (``parts``) needed per ``key`` for each partition to fit one side of a block."""
    return nodes.groupBy(*key).agg(
        F.ceil(F.sum(F.col("size") + NODE_WEIGHT) / SIDE_WEIGHT).alias("parts")
    )


def _build_pivot_blocks(candidates: DataFrame) -> DataFrame:
    """Build block assignments with a pivot on one side and a partition of its assigned nodes on the other."""
    assigned_nodes = candidates.where("node != home").select("node", "home", "size")
    assigned_nodes = join_lookup(
        assigned_nodes, _count_partitions(assigned_nodes, "home"), "home"
    ).withColumn("cell", F.concat_ws(" ", "home", F.expr(PARTITION_SQL)))
    pivots = assigned_nodes.selectExpr("cell", "home AS node", "0 AS side").distinct()
    return pivots.union(assigned_nodes.selectExpr("cell", "node", "2 AS side"))


def _with_groups(candidates: DataFrame, pivot_links: DataFrame) -> DataFrame:
    """Assign each node a ``group``, keyed by its pivot and whether it is linked to that pivot."""
    linked_nodes = pivot_links.selectExpr("other AS node", "true AS linked").distinct()
    return join_lookup(
        candidates.select("node", "home", "size"), linked_nodes, "node"
    ).selectExpr(
        "node",
        "size",
        "named_struct('home', home, 'linked', nvl(linked, node = home)) AS group",
    )


def _find_group_pairs(members: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Pair each node of a ``group`` with every ``other`` group in its buckets that it might not be linked to yet."""
    grouped_members = members.join(node_groups, "node")
    bucket_groups = grouped_members.groupBy(
        "bucket", F.col("group").alias("other")
    ).count()
    return (
        join_lookup(grouped_members, bucket_groups, "bucket", how="inner")
        .where("group != other OR (NOT group.linked AND count > 1)")
        .select("node", "size", "group", "other")
        .distinct()
    )


def _with_partition_counts(group_pairs: DataFrame) -> DataFrame:
    """Add both sides' partition counts (``parts``, ``other_parts``), dropping group pairs with an empty side."""
    side_counts = _count_partitions(group_pairs, "group", "other")
    pair_counts = side_counts.join(
        side_counts.toDF("other", "group", "other_parts"), ["group", "other"]
    )
    return join_lookup(group_pairs, pair_counts, "group", "other", how="inner")


def _prune_group_pairs(
    group_pairs: DataFrame,
    candidates: DataFrame,
    matcher: NearDuplicateMatcher,
    scratch_dir: str,
) -> DataFrame:
    """Split pairs of large groups into pairs of tiers, pruning from each the nodes that cannot reach the threshold.

    The intersection of two texts is limited to the non-exclusive shingles of either, and their union contains all of
    one text plus the exclusive shingles of the other. Tiers group texts with similar exclusive shingle counts, so that
    a few true duplicates, which have almost none, do not loosen this bound for the whole group.
    """
    sized_pairs = stored(
        _with_partition_counts(group_pairs).withColumn(
            "crowds", F.least("parts", "other_parts") > 1
        ),
        scratch_dir,
    )
    large_pairs = sized_pairs.where("crowds")
    if large_pairs.isEmpty():
        return group_pairs
    with_counts = large_pairs.join(
        _count_exclusive_shingles(
            candidates.join(large_pairs, "node", "semi"), matcher
        ),
        "node",
    )
    with_counts = stored(
        with_counts.selectExpr(
            "*", f"floor(log2(1 + private) * {TIERS_PER_DOUBLING}) AS tier"
        ),
        scratch_dir,
    )
    tiers = with_counts.groupBy("group", "other", "tier").min("private", "n_shingles")
    tier_pairs = join_lookup(
        with_counts,
        tiers.toDF("other", "group", "other_tier", "least_private", "least"),
        "group",
        "other",
    )

    max_intersection = F.expr("n_shingles - private")
    min_union = F.expr("greatest(n_shingles + least_private, private + least)")
    viable_pairs = tier_pairs.where(
        max_intersection * matcher.threshold.denominator
        >= min_union * matcher.threshold.numerator
    )
    unsplit_pairs = sized_pairs.where("NOT crowds").selectExpr(
        "*", "0L AS tier", "0L AS other_tier"
    )
    columns = (
        "node",
        "size",
        "struct(group, tier) AS group",
        "struct(other AS group, other_tier AS tier) AS other",
    )
    return stored(
        viable_pairs.selectExpr(*columns).union(unsplit_pairs.selectExpr(*columns)),
        scratch_dir,
    )


def _count_exclusive_shingles(
    candidates: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Return each text's ``node``, ``n_shingles`` and count of shingles found in no other candidate (``private``)."""
    texts = candidates.withColumn("text_id", F.xxhash64("text"))
    shingle = F.explode(map_texts(matcher.listed_sets, "array<long>", "text")).alias(
        "shingle"
    )
    exclusive_counts = (
        texts.select("node", "text_id", shingle)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("text_id").alias("text_id"),
        )
        .where("texts = 1")
        .groupBy("node", "text_id")
        .count()
    )
    return texts.join(exclusive_counts, ["node", "text_id"], "left").selectExpr(
        "node", "n_shingles", "nvl(count, 0) AS private"
    )


def _build_group_pair_blocks(group_pairs: DataFrame) -> DataFrame:
    """Assign each node to one block per partition on the opposite side of each of its group pairs."""
    return (
        _with_partition_counts(group_pairs)
        .selectExpr("node", "group", f"{PARTITION_SQL} AS part", "other", "other_parts")
        .distinct()
        .selectExpr("*", "explode(sequence(0, other_parts - 1)) AS other_part")
        .selectExpr(
            "node",
            "concat(string(group), part) AS here",
            "concat(string(other), other_part) AS there",
        )
        .selectExpr(
            "concat(least(here, there), greatest(here, there)) AS cell",
            "node",
            "CASE WHEN here < there THEN 0 WHEN here = there THEN 1 ELSE 2 END AS side",
        )
    )


def _compare(
    seats: DataFrame, candidates: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Return the links found within each block, given the node-to-block assignments in ``seats``."""
    block_rows = seats.join(candidates.select("node", "signature", "text"), "node")
    by_block = block_rows.repartition("cell").sortWithinPartitions(
        "cell", "side", "node"
    )
    return by_block.mapInArrow(
        partial(_find_block_links, matcher), "one long, other long"
    )


def _find_block_links(
    matcher: NearDuplicateMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_batches in iter_sorted_groups(batches, "cell"):
        if links := list(
            ComparisonBlock(matcher, pa.concat_batches(list(block_batches))).links()
        ):
            yield pa.record_batch(list(np.array(links).T), ["one", "other"])
