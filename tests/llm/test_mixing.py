"""Tests for mixture budgets against hand-computed values and sampling against a full sort."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyline.llm.mixing import (
    Level,
    MixtureConfig,
    compute_leaf_budgets,
    sample_mixture,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, domain string, lang string, source string"
LEAF_WORD_COUNTS = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 50,
    ("web", "de", "a"): 100,
    ("books", "en", "c"): 2000,
    ("books", "en", None): 2000,
    ("spam", "en", "d"): 500,
}


@pytest.fixture(scope="module")
def docs(spark):
    doc_specs = [
        (num_words, leaf)
        for leaf, total_words in LEAF_WORD_COUNTS.items()
        for num_words in [1, 2, 3, 4] * (total_words // 10)
    ]
    rows = [
        (doc_id, "word " * num_words, *leaf)
        for doc_id, (num_words, leaf) in enumerate(doc_specs)
    ]
    return spark.createDataFrame(
        rows + [(-1, None, "web", "en", "b"), (-2, " ", "web", "fr", "b")],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def mixture(spark):
    domain_level = Level.of("domain", F.col("domain"), {"web": 3, "books": 1})
    return MixtureConfig(
        [
            domain_level,
            *(Level(name, F.col(name), F.lit(1)) for name in ("lang", "source")),
        ]
    )


@pytest.mark.parametrize(
    "total, epochs, budgets",
    [
        (160, 1, [30, 30, 60, 20, 20]),
        # German and source b have too few tokens. Source a covers both shortfalls; books get no extra budget.
        (400, 1, [150, 50, 100, 50, 50]),
        (800, 2, [300, 100, 200, 100, 100]),
        # Budget is reallocated to books only after all web data is exhausted.
        (2000, 1, [1000, 50, 100, 425, 425]),
        (10**9, 2, [2000, 100, 200, 4000, 4000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    docs, mixture, total, epochs, budgets
):
    actual = compute_leaf_budgets(
        docs, replace(mixture, total_tokens=total, max_epochs=epochs)
    ).collect()
    assert {row[:3]: row.budget for row in actual} == dict(
        zip(LEAF_WORD_COUNTS, budgets)
    )


def test_leaf_sample_is_prefix_of_seeded_epoch_order(docs, mixture):
    mixture = replace(mixture, share=0.45, max_epochs=3, seed=5)
    remaining_budgets = {
        row[:3]: row.budget for row in compute_leaf_budgets(docs, mixture).collect()
    }
    assert sum(remaining_budgets.values()) == pytest.approx(
        0.45 * sum(LEAF_WORD_COUNTS.values()), abs=2
    )
    epoch_docs = docs.selectExpr("*", "explode(sequence(0L, 2L)) AS epoch")
    expected = []
    for row in epoch_docs.orderBy(
        "epoch", F.expr("xxhash64(5L, epoch, xxhash64(doc_id, text))")
    ).collect():
        if (num_words := len((row.text or "").split())) and remaining_budgets.get(
            row[2:5], 0
        ) > 0:
            remaining_budgets[row[2:5]] -= num_words
            expected.append(row)
    assert {row.epoch for row in expected} == {0, 1, 2}
    assert Counter(sample_mixture(docs.repartition(5), mixture).collect()) == Counter(
        expected
    )


def test_large_leaf_with_duplicate_rows_is_truncated_at_budget(spark):
    docs = spark.range(200_000).selectExpr(
        "id div 2 AS doc_id", "'' AS text", "3 AS n_tokens"
    )
    mixture = MixtureConfig(
        [Level("all", F.lit("all"), F.lit(1))], total_tokens=100_001, tokens="n_tokens"
    )
    sampled_ids = {}
    for seed in (1, 2):
        id_counts = Counter(
            sample_mixture(docs, replace(mixture, seed=seed))
            .toArrow()["doc_id"]
            .to_pylist()
        )
        assert set(id_counts.values()) == {2} and 6 * len(id_counts) == 100_002
        sampled_ids[seed] = set(id_counts)
    assert len(sampled_ids[1] & sampled_ids[2]) < len(sampled_ids[1]) / 4
