"""Tests that the sharded suffix tree matches a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from adtally.llm import queries, statements, suffix_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_statement,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, values

END = " end"


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth, min_share, min_count, min_divergence):
        self.max_depth = max_depth
        self.next = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for depth in range(len(history) + 1):
                self.next[history[len(history) - depth :]][token] += 1
        self.total = {context: counts.total() for context, counts in self.next.items()}
        count_of_counts = {
            context: Counter(counts.values()) for context, counts in self.next.items()
        }
        self.discount = {
            context: (n[1] + 1) / (n[1] + 2 * n[2] + 2)
            for context, n in count_of_counts.items()
        }
        frequent_contexts = (
            c
            for c, total in self.total.items()
            if c and total >= max(min_count, min_share * self.total[()])
        )
        self.states = {
            (),
            *(
                context
                for context in frequent_contexts
                if self.divergence(context) >= min_divergence
            ),
        }

    def steps(self, text):
        tokens = [END, *split_words(text), END]
        return [
            (tuple(tokens[max(0, i - self.max_depth) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, token, context, left_out=0):
        counts = self.next[context]
        count = counts[token] - left_out
        total = self.total[context] - left_out
        num_distinct = len(counts)
        if not context:
            return (count + 0.1) / (total + 0.1 * (num_distinct + 1))
        backoff_mass = self.discount[context] * (
            num_distinct - (left_out and not count)
        )
        return (
            max(count - self.discount[context], 0)
            + backoff_mass * self.probability(token, context[1:], left_out)
        ) / total

    def divergence(self, context):
        def log_likelihood_ratio(token):
            return math.log(
                self.probability(token, context, 1)
                / self.probability(token, context[1:], 1)
            )

        return (
            sum(
                count * log_likelihood_ratio(token)
                for token, count in self.next[context].items()
            )
            / self.total[context]
        )

    def state(self, history):
        return history if history in self.states else self.state(history[1:])

    def scores(self, text):
        steps = [(self.state(history), token) for history, token in self.steps(text)]
        return (
            len(steps),
            sum(token in self.next[()] for _, token in steps),
            sum(math.log10(self.probability(token, ())) for _, token in steps),
            sum(math.log10(self.probability(token, state)) for state, token in steps),
            sum(len(state) for state, _ in steps) / len(steps),
        )


def with_memory(seed):
    """Generate synthetic text in which the word after the bigram "x y" depends on the word before it."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["a x y b", "c x y d", generate_text(rng.random(), 3, 300)])
        for _ in range(30)
    )


@pytest.mark.parametrize("min_share", [1e-5, 4e-3])
def test_scores_match_reference_with_small_blocks_and_shards(
    spark, monkeypatch, min_share
):
    for name, size in (
        ("BLOCK_BYTES", 9_000),
        ("SHARD_TOKENS", 150),
        ("PAIRS_AT_ONCE", 40),
    ):
        monkeypatch.setattr(suffix_tree, name, size)
    settings = {
        "max_depth": 4,
        "min_share": min_share,
        "min_count": 4,
        "min_divergence": 0.01,
    }
    train_texts = [*map(with_memory, range(60)), with_memory(0), *EDGE_CASE_TEXTS[:5]]
    eval_texts = [
        *train_texts,
        *EDGE_CASE_TEXTS,
        *map(with_memory, range(60, 70)),
        generate_text(1, 20_000),
    ]
    reference = ReferenceSuffixTree(train_texts, **settings)
    model = suffix_tree.fit(documents(spark, train_texts), **settings)

    assert ("a", "x", "y") in reference.states and (
        "b",
        "a",
        "x",
        "y",
    ) not in reference.states
    assert (
        len(set(model.states)) == len(reference.states) and model.tree.lanes.max() > 1
    )
    rows = sorted(
        suffix_tree.score(
            with_conflicting_columns(documents(spark, eval_texts), "block", "score"),
            model,
        ).collect()
    )
    assert [row[1:] for row in rows] == [
        pytest.approx(reference.scores(text), rel=1e-6) for text in eval_texts
    ]
    for state in sorted(reference.states)[:20]:
        assert sum(
            reference.probability(token, state)
            for token in [*reference.next[()], "unseen"]
        ) == pytest.approx(1)


def test_model_fit_on_empty_corpus_scores_every_row_with_no_known_tokens(spark):
    model = suffix_tree.fit(documents(spark, []))
    scores_df = suffix_tree.score(
        documents(spark, ["a b", "a b", None], doc_id=[7, 7, None]), model
    )
    assert values(scores_df, "doc_id", "n_tokens", "n_known", "score") == [
        (None, 1, 0, 0),
        (7, 3, 0, 0),
        (7, 3, 0, 0),
    ]
    assert (
        model.train_tokens == 0
        and suffix_tree.score(documents(spark, []), model).isEmpty()
    )


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_documents(
    spark, data_dirs
):
    scores_table = queries.suffix_tree_scores(spark, data_dirs["sf0.01"]).toArrow()
    scores_pdf = scores_table.to_pandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in scores_pdf.doc_id
    ]
    folds = scores_table.select(["doc_id", "held_out"])
    expected = run_statement(
        data_dirs["sf0.01"], statements.UNIGRAM_SCORES_SQL, folds=folds
    )
    assert_same_rows(
        scores_pdf[
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
        ].itertuples(False),
        expected,
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert held_out_pdf.score.sum() > 0.95 * held_out_pdf.base_score.sum()
