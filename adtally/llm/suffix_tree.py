"""Score texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

A context is the sequence of tokens preceding a position, and its parent is the same without the oldest token.
Contexts that are frequent, and whose next-token distribution diverges from their parent's, become the states of
the model. Each token is predicted from the longest state that is a suffix of its history.

A frequent context covers a minimum fraction of the corpus, which bounds the tree size, so every task holds a copy.
The next-token counts grow with the corpus. They are stored unpruned in a sharded table, and each block of texts
looks up its distinct (state, token) pairs in those shards. Tokens are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import slice_by_size, iter_sorted_groups, iter_text_slices
from adtally.llm.ragged import RaggedArray, run_offsets
from adtally.llm.tables import select_id_and_text, compute_num_tasks, count_text_bytes
from adtally.llm.words import mix64, split_on_whitespace
from adtally.workspace import stored

# The node id of the empty context, and the token that marks both the start and the end of a text.
ROOT = 0
BOUNDARY_TOKEN = np.uint64(1)

# Additive smoothing at the root, applied to every known token and to a single out-of-vocabulary class.
PSEUDO_COUNT = 0.1

# Per-task memory budgets: bytes of text, training tokens per shard, and pairs per merge or lookup batch.
BLOCK_BYTES = 10_000_000
SHARD_TOKENS = 1_000_000
PAIRS_AT_ONCE = 1_000_000

# The upper 16 bits of a node id are stored in a separate column because they are mostly zero and compress well.
PAIR_SCHEMA = "shard long, tokens array<long>, runs array<int>, nodes array<short>, upper_halves array<short>"
COUNT_SCHEMA = f"{PAIR_SCHEMA}, counts array<long>"
LOOKUP_RESULT_SCHEMA = (
    "block long, shard long, log_p array<float>, token_counts array<long>"
)
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, mean_depth double"


class TokenNodePairs(NamedTuple):
    """Distinct (token, node) pairs, sorted by shard and token. Serialized rows run-length encode tokens per shard."""

    shards: np.ndarray
    tokens: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of_rows(cls, rows: pa.RecordBatch) -> TokenNodePairs:
        tokens, run_lengths, *node_halves = (
            RaggedArray.of_lists(rows[name])
            for name in ("tokens", "runs", "nodes", "upper_halves")
        )
        nodes = (
            np.stack([half.values for half in node_halves], axis=1).view("<i4").ravel()
        )
        shards = np.repeat(rows["shard"].to_numpy(), node_halves[0].sizes)
        return cls(
            shards, np.repeat(tokens.values, run_lengths.values).view(np.uint64), nodes
        )

    def to_rows(self, **pair_columns: np.ndarray) -> pa.RecordBatch:
        shard_offsets = run_offsets(self.shards)
        token_offsets = run_offsets(self.shards, self.tokens)
        shard_token_offsets = np.searchsorted(token_offsets, shard_offsets)
        list_columns = {
            "tokens": RaggedArray(
                self.tokens[token_offsets[:-1]].view(np.int64), shard_token_offsets
            ),
            "runs": RaggedArray(
                np.diff(token_offsets).astype(np.int32), shard_token_offsets
            ),
            "nodes": RaggedArray(self.nodes.astype(np.int16), shard_offsets),
            "upper_halves": RaggedArray(
                (self.nodes >> 16).astype(np.int16), shard_offsets
            ),
            **{
                name: RaggedArray(values, shard_offsets)
                for name, values in pair_columns.items()
            },
        }
        return pa.record_batch(
            {"shard": self.shards[shard_offsets[:-1]]}
            | {k: v.to_lists() for k, v in list_columns.items()}
        )


@dataclass(frozen=True)
class ContextTree:
    """Candidate frequent contexts, numbered in depth order. A single-token context uses that token as its key.

    All counts for a token are stored in one shard, except that a common token is salted across several ``lanes``.
    The salt comes from the context's most recent token, its ``branch``, so a context and its suffixes stay co-located.
    """

    keys: pd.Index
    parent: np.ndarray
    depth: np.ndarray
    branch: np.ndarray
    lanes: np.ndarray
    shards: int

    def __len__(self) -> int:
        return len(self.keys)

    def locate(self, tokens: np.ndarray) -> np.ndarray:
        """Return the node id of the longest matching context before each token."""
        nodes = np.full(len(tokens), ROOT, np.int32)
        positions = np.arange(len(tokens))
        keys = np.zeros(len(tokens), np.uint64)
        for depth in range(1, self.depth[-1] + 1):
            keys = mix64(keys) + tokens[positions - depth]
            matches = self.keys.get_indexer(keys)
            nodes[positions[matches >= 0]] = matches[matches >= 0]
            can_extend = (matches >= 0) & (tokens[positions - depth] != BOUNDARY_TOKEN)
            positions = positions[can_extend]
            keys = keys[can_extend]
        return nodes

    def pairs(
        self, tokens: np.ndarray, nodes: np.ndarray
    ) -> tuple[TokenNodePairs, np.ndarray]:
        """Return the deduplicated pairs, sorted independently of input order, and each input's index into them."""
        codes, vocabulary = pd.factorize(tokens, sort=True)
        pair_keys, codes = np.unique(codes * len(self) + nodes, return_inverse=True)
        token_codes, node_ids = np.divmod(pair_keys, len(self))

        base_shards = (vocabulary % np.uint64(self.shards)).astype(np.int64)
        num_salts = np.append(self.lanes, 1)[self.keys.get_indexer(vocabulary)]
        shard_ids = (
            base_shards[token_codes] + self.branch[node_ids] % num_salts[token_codes]
        ) % self.shards
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        return (
            TokenNodePairs(
                shard_ids[order],
                vocabulary[token_codes[order]],
                node_ids[order].astype(np.int32),
            ),
            rank[codes],
        )


def _find_longest_suffixes(
    parent: np.ndarray, depth: np.ndarray, is_selected: np.ndarray
) -> np.ndarray:
    """Return each node's longest suffix for which ``is_selected`` is true, falling back to the root."""
    suffix = np.arange(len(parent), dtype=np.int32)
    for _ in range(depth[-1]):
        suffix = np.where(is_selected[suffix], suffix, parent[suffix])
    return suffix


class SmoothingStats(NamedTuple):
    """Per-context statistics: total next-token count, number of distinct next tokens, and absolute discount."""

    total: np.ndarray
    kinds: np.ndarray
    discount: np.ndarray

    def unigram(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given token counts."""
        smoothed_total = (
            self.total[ROOT] - left_out + PSEUDO_COUNT * (self.kinds[ROOT] + 1)
        )
        return (counts - left_out + PSEUDO_COUNT) / smoothed_total


class CountShard:
    """One row of the count table, with every count rolled up to all suffixes of its context."""

    def __init__(self, tree: ContextTree, row: pa.RecordBatch):
        _, tokens, nodes = TokenNodePairs.of_rows(row)
        codes, vocabulary = pd.factorize(tokens)
        counts = row["counts"].flatten().to_numpy()
        levels = []
        for _ in range(tree.depth[-1] + 1):
            levels.append(pd.Series(counts, codes * len(tree) + nodes))
            non_root = nodes != ROOT
            codes = codes[non_root]
            nodes = tree.parent[nodes[non_root]]
            counts = counts[non_root]
        self.tree = tree
        self.vocabulary = pd.Index(vocabulary)
        self.counts = pd.concat(levels).groupby(level=0, sort=False).sum()

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token, context node and count of every entry in the shard."""
        codes, nodes = np.divmod(self.counts.index.to_numpy(), len(self.tree))
        return self.vocabulary.to_numpy()[codes], nodes, self.counts.to_numpy()

    def count(self, tokens: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the number of times each token followed its context."""
        keys = self.vocabulary.get_indexer(tokens) * len(self.tree) + nodes
        return np.append(self.counts.to_numpy(), 0)[self.counts.index.get_indexer(keys)]

    def token_count(self, smoothing: SmoothingStats, tokens: np.ndarray) -> np.ndarray:
        """Return each token's corpus count. Tokens that may span shards use their single-token context's total."""
        token_nodes = self.tree.keys.get_indexer(tokens)
        return np.where(
            token_nodes >= 0, smoothing.total[token_nodes], self.count(tokens, ROOT)
        )

    def probability(
        self,
        smoothing: SmoothingStats,
        tokens: np.ndarray,
        nodes: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Compute probabilities with interpolated absolute discounting. Use ``left_out=1`` for leave-one-out."""
        result = np.empty(len(tokens))
        non_root = nodes != ROOT
        result[~non_root] = smoothing.unigram(
            self.token_count(smoothing, tokens[~non_root]), left_out
        )
        if non_root.any():
            tokens, nodes = tokens[non_root], nodes[non_root]
            count = self.count(tokens, nodes) - left_out
            discount = smoothing.discount[nodes]
            backoff_mass = discount * (smoothing.kinds[nodes] - left_out * (count == 0))
            parent_prob = self.probability(
                smoothing, tokens, self.tree.parent[nodes], left_out
            )
            result[non_root] = (
                np.maximum(count - discount, 0) + backoff_mass * parent_prob
            ) / (smoothing.total[nodes] - left_out)
        return result


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model. ``states`` maps each context in the tree to its longest retained suffix."""

    tree: ContextTree
    smoothing: SmoothingStats
    states: np.ndarray
    counts: DataFrame
    train_bytes: int

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including boundary tokens."""
        return int(self.smoothing.total[ROOT])


def fit(
    docs: DataFrame,
    max_depth: int = 4,
    min_share: float = 1e-5,
    min_count: int = 8,
    min_divergence: float = 0.01,
) -> SuffixTreeModel:
    """Fit a model on ``text``, split on whitespace with A-Z lower-cased and a boundary token appended.

    A context of up to ``max_depth`` tokens is retained if it precedes at least ``min_count`` tokens and a fraction
    ``min_share`` of all tokens, and if the Kullback-Leibler divergence of its distribution from its parent's reaches
    ``min_divergence`` nats. The divergence is a leave-one-out estimate, since with a vocabulary of millions of
    words any small sample would otherwise appear to diverge. The tree has at most ``2 * max_depth / min_share``
    nodes. Null texts are treated as empty, rows are not deduplicated, and empty input gives an empty vocabulary.
    """
    if min_count < 2 or not 0 < min_share <= 1:
        raise ValueError(
            "min_count must be at least 2, and min_share above 0 and at most 1"
        )
    texts = docs.select(F.col("text").cast("string"))
    train_bytes = count_text_bytes(texts)
    texts = texts.coalesce(compute_num_tasks(texts, train_bytes, BLOCK_BYTES))

    tree = _build_tree(texts, max_depth, min_share, min_count)
    partial_counts = texts.mapInArrow(
        partial(_count_blocks, tree), COUNT_SCHEMA
    ).repartition("shard")
    counts = stored(
        partial_counts.sortWithinPartitions("shard").mapInArrow(
            partial(_merge_shards, tree), COUNT_SCHEMA
        )
    )

    total, n_distinct, n_singletons, n_doubletons = _sum_by_node(
        counts, tree, _compute_count_statistics, 4
    ).astype(np.int64)
    n_distinct[ROOT] += np.count_nonzero(tree.depth == 1)
    smoothing = SmoothingStats(
        total, n_distinct, (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
    )

    frequent = (total >= max(min_count, min_share * total[ROOT])) & (tree.depth > 0)
    (gain,) = _sum_by_node(
        counts, tree, partial(_gain_over_parent, smoothing, frequent), 1
    )
    states = _find_longest_suffixes(
        tree.parent, tree.depth, frequent & (gain >= min_divergence * total)
    )
    return SuffixTreeModel(tree, smoothing, states, counts, train_bytes)


def score(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return one score row per input row of ``doc_id`` and ``text``, including rows with null or duplicate ids.

    ``score`` is the model's log10 probability of the whole text and ``base_score`` is the unigram baseline.
    ``n_tokens`` includes the boundary token, so it is 1 for a null or empty text. ``n_known`` counts the tokens seen
    in training, and ``mean_depth`` is the mean length of the states used. Other input columns are ignored.
    """
    texts = select_id_and_text(docs)
    tree = model.tree
    states = model.states
    smoothing = model.smoothing
    total_bytes = count_text_bytes(texts)
    n_blocks = compute_num_tasks(texts, total_bytes, BLOCK_BYTES)
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), n_blocks)
    ).repartition("block")
    requests = blocks.groupBy("block").applyInArrow(
        lambda block: _build_lookup_requests(tree, states, block),
        f"{PAIR_SCHEMA}, block long",
    )

    # Replicate the shards when the input is larger than the training set, to bound the lookups per replica.
    n_replicas = max(1, total_bytes // max(model.train_bytes, BLOCK_BYTES))
    lookup_results = (
        model.counts.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        .unionByName(
            requests.withColumn("copy", F.col("block") % n_replicas),
            allowMissingColumns=True,
        )
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.asc_nulls_first("block"))
        .mapInArrow(partial(_resolve_lookups, tree, smoothing), LOOKUP_RESULT_SCHEMA)
    )
    cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, results: _aggregate_scores(
            tree, states, smoothing, block, results
        ),
        SCORE_SCHEMA,
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    """Hash each text's words and append a boundary token. With wraparound indexing, one also precedes each text."""
    words = split_on_whitespace(texts).hashes()
    return RaggedArray(
        np.insert(words.values, words.offsets[1:], BOUNDARY_TOKEN),
        words.offsets + np.arange(len(words) + 1),
    )


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[RaggedArray]]:
    block, block_bytes = [], 0
    for texts in (
        part for batch in batches for part in iter_text_slices(batch["text"])
    ):
        block.append(_tokenize(texts))
        block_bytes += texts.nbytes
        if block_bytes >= BLOCK_BYTES:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def _build_tree(
    texts: DataFrame, max_depth: int, min_share: float, min_count: int
) -> ContextTree:
    """Build the tree of candidate frequent contexts, which are later filtered by their exact counts.

    A block emits only contexts whose local frequency exceeds ``min_share / 2``, so each context is undercounted
    by at most that fraction of the corpus.
    """
    find_candidates = partial(_find_candidate_contexts, max_depth, min_share / 2)
    partial_counts = texts.mapInArrow(
        find_candidates, "depth long, key long, parent long, count long"
    )
    contexts = stored(
        partial_counts.groupBy("depth", "key", "parent").agg(
            F.sum("count").alias("count")
        )
    )
    n_tokens = contexts.where("depth = 0").agg(F.sum("count")).first()[0] or 0
    threshold = max(min_count, min_share * n_tokens) - min_share / 2 * n_tokens
    candidates = contexts.where(
        (F.col("depth") > 0) & (F.col("count") >= threshold)
    ).toArrow()
    candidates = candidates.sort_by([("depth", "ascending"), ("key", "ascending")])

    depth, keys, parent_keys, count = (
        np.append(0, column.to_numpy()) for column in candidates.columns
    )
    index = pd.Index(keys.view(np.uint64))
    parent = index.get_indexer(parent_keys.view(np.uint64)).astype(np.int32)
    n_shards = compute_num_tasks(texts, n_tokens, SHARD_TOKENS)
    num_salts = 1 + (2 * n_shards * (count / max(n_tokens, 1))).astype(np.int64)
    return ContextTree(
        index,
        parent,
        depth,
        _find_longest_suffixes(parent, depth, depth == 1),
        num_salts,
        n_shards,
    )


def _find_candidate_contexts(
    max_depth: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_token_blocks(batches):
        tokens = RaggedArray.stack(block).values
        yield pa.record_batch(
            {"depth": [0], "key": [0], "parent": [0], "count": [len(tokens)]}
        )
        positions = np.arange(len(tokens))
        keys = np.zeros(len(tokens), np.uint64)
        for depth in range(1, max_depth + 1):
            oldest_tokens = tokens[positions - depth]
            codes, child_keys = pd.factorize(mix64(keys) + oldest_tokens)
            parent_keys = np.empty_like(child_keys)
            counts = np.bincount(codes)
            parent_keys[codes] = keys
            is_frequent = counts > share * len(tokens)
            columns = (
                np.full(len(child_keys), depth),
                child_keys.view(np.int64),
                parent_keys.view(np.int64),
                counts,
            )
            yield pa.record_batch(
                [column[is_frequent] for column in columns],
                ["depth", "key", "parent", "count"],
            )
            can_extend = is_frequent[codes] & (oldest_tokens != BOUNDARY_TOKEN)
            positions = positions[can_extend]
            keys = child_keys[codes[can_extend]]


def _extract_block_pairs(
    tree: ContextTree, states: np.ndarray, block: list[RaggedArray]
) -> tuple[TokenNodePairs, RaggedArray]:
    """Return a block's distinct (token, state) pairs, and its texts encoded as indices into those pairs."""
    nodes = np.concatenate([states[tree.locate(part.values)] for part in block])
    tokens = RaggedArray.stack(block)
    pairs, pair_indices = tree.pairs(tokens.values, nodes)
    return pairs, RaggedArray(pair_indices, tokens.offsets)


def _count_blocks(
    tree: ContextTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_token_blocks(batches):
        pairs, pair_indices = _extract_block_pairs(
            tree, np.arange(len(tree), dtype=np.int32), block
        )
        yield pairs.to_rows(counts=np.bincount(pair_indices.values))


def _merge_shards(
    tree: ContextTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in iter_sorted_groups(batches, "shard"):
        merged = []
        for rows in _split_batches(group):
            rows = pa.concat_batches([*merged, rows])
            pairs, pair_indices = tree.pairs(*TokenNodePairs.of_rows(rows)[1:])
            merged = [
                pairs.to_rows(
                    counts=np.bincount(pair_indices, rows["counts"].flatten()).astype(
                        np.int64
                    )
                )
            ]
        yield from merged


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        yield from (
            rows[part]
            for part in slice_by_size(
                rows["nodes"].value_lengths().to_numpy(), PAIRS_AT_ONCE
            )
        )


def _sum_by_node(
    counts: DataFrame,
    tree: ContextTree,
    compute_stats: Callable[[CountShard], tuple],
    n_stats: int,
) -> np.ndarray:
    """Sum statistics by node across shards. ``compute_stats`` returns node ids followed by ``n_stats`` arrays."""
    stat_columns = [f"amount_{i}" for i in range(n_stats)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_stats, len(tree)))
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            nodes, *stats = compute_stats(CountShard(tree, row))
            sums += [np.bincount(nodes, stat, len(tree)) for stat in stats]
        nonzero_nodes = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_nodes, *sums[:, nonzero_nodes]], ["node", *stat_columns]
        )

    partial_sums = counts.mapInArrow(
        sum_partition,
        ", ".join(["node long", *(f"{name} double" for name in stat_columns)]),
    )
    nodes, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("node").sum(*stat_columns).toArrow().columns
    )
    result = np.zeros((n_stats, len(tree)))
    result[:, nodes] = sums
    return result


def _compute_count_statistics(shard: CountShard) -> tuple:
    """Return each entry's node and its contribution to the total, distinct, singleton and doubleton counts.

    The root's distinct count excludes tokens that are themselves contexts in the tree, as they may span shards.
    """
    tokens, nodes, counts = shard.entries()
    is_shard_local = (nodes != ROOT) | (shard.tree.keys.get_indexer(tokens) < 0)
    return nodes, counts, is_shard_local, counts == 1, counts == 2


def _gain_over_parent(
    smoothing: SmoothingStats, frequent: np.ndarray, shard: CountShard
) -> tuple:
    tokens, nodes, counts = shard.entries()
    is_frequent = frequent[nodes]
    tokens, nodes, counts = tokens[is_frequent], nodes[is_frequent], counts[is_frequent]
    node_prob, parent_prob = (
        shard.probability(smoothing, tokens, contexts, left_out=1)
        for contexts in (nodes, shard.tree.parent[nodes])
    )
    return nodes, counts * np.log(node_prob / parent_prob)


def _read_block(
    tree: ContextTree, states: np.ndarray, block: pa.Table
) -> tuple[TokenNodePairs, RaggedArray]:
    return _extract_block_pairs(
        tree,
        states,
        [
            _tokenize(part)
            for chunk in block["text"].chunks
            for part in iter_text_slices(chunk)
        ],
    )


def _build_lookup_requests(
    tree: ContextTree, states: np.ndarray, block: pa.Table
) -> pa.Table:
    rows = _read_block(tree, states, block)[0].to_rows()
    return pa.table(
        rows.append_column("block", pa.repeat(block["block"][0], len(rows)))
    )


def _resolve_lookups(
    tree: ContextTree, smoothing: SmoothingStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve lookups per shard replica. Each group holds the shard's counts row, if any, then the block requests."""
    for group in iter_sorted_groups(batches, "shard", "copy"):
        shard = None
        for rows in _split_batches(group):
            n_count_rows = rows["block"].null_count
            shard = shard or CountShard(tree, rows[:n_count_rows])
            requests = rows[n_count_rows:]
            tokens = RaggedArray.of_lists(requests["tokens"])
            nodes = RaggedArray.of_lists(requests["nodes"])
            log_p = np.log10(
                shard.probability(smoothing, *TokenNodePairs.of_rows(requests)[1:])
            ).astype(np.float32)
            token_counts = shard.token_count(smoothing, tokens.values.view(np.uint64))
            yield (
                requests.select(["block", "shard"])
                .append_column("log_p", RaggedArray(log_p, nodes.offsets).to_lists())
                .append_column(
                    "token_counts", RaggedArray(token_counts, tokens.offsets).to_lists()
                )
            )


def _aggregate_scores(
    tree: ContextTree,
    states: np.ndarray,
    smoothing: SmoothingStats,
    block: pa.Table,
    lookup_results: pa.Table,
) -> pa.Table:
    pairs, pair_indices = _read_block(tree, states, block)
    lookup_results = lookup_results.sort_by("shard")
    run_lengths = np.diff(run_offsets(pairs.shards, pairs.tokens))
    counts = np.repeat(
        RaggedArray.of_lists(lookup_results["token_counts"]).values, run_lengths
    )

    def sum_per_text(pair_values: np.ndarray) -> np.ndarray:
        return pair_indices.sum(pair_values[pair_indices.values])

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_tokens": pair_indices.sizes,
            "n_known": sum_per_text(np.sign(counts)),
            "base_score": sum_per_text(np.log10(smoothing.unigram(counts))),
            "score": sum_per_text(
                RaggedArray.of_lists(lookup_results["log_p"]).values.astype(np.float64)
            ),
            "mean_depth": sum_per_text(tree.depth[pairs.nodes]) / pair_indices.sizes,
        }
    )
