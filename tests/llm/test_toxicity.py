"""Test clause-level toxicity scoring and evaluate the trained model on held-out documents.

The insults and threats here are synthetic test data.
"""

import zlib

import pytest

from tallyline.llm import queries
from tallyline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_words,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, clauses, toxic",
    [
        ("", {}, False),
        ("Your skill with an idiom is foolproof.", {}, False),
        ("You are an idiot.", {"asserted aimed insult": 1}, True),
        ("What an IDIOT you are", {"asserted aimed insult": 1}, True),
        (
            "You’re a total moron! Du Trottel!",
            {"asserted aimed tirade": 1, "asserted aimed insult": 1},
            True,
        ),
        ("That was a stupid bug. You fixed it.", {"asserted unaimed insult": 1}, False),
        ("You are not an idiot.", {"negated aimed insult": 1}, False),
        ("No, you are an idiot.", {"asserted aimed insult": 1}, True),
        ("She said, you are an idiot.", {"reported aimed insult": 1}, False),
        ("She said so. You are an idiot.", {"asserted aimed insult": 1}, True),
        (
            'The note read "Go away. You idiot." and was unsigned.',
            {"reported aimed insult": 1},
            False,
        ),
        ('An open " quote\nYou idiot', {"asserted aimed insult": 1}, True),
        ("I will kill you.", {"asserted aimed threat": 1}, True),
        ("I will never hurt you.", {"negated aimed threat": 1}, False),
        ("This will kill the process.", {"asserted unaimed threat": 1}, False),
    ],
)
def test_term_weight_depends_on_clause_context(text, clauses, toxic):
    score, clause_counts = ToxicityModel().assess(text)
    assert (clause_counts, score >= 0.5) == (clauses, toxic)


def test_scores_texts_without_truncation(spark):
    texts = [
        None,
        "",
        "calm words " * 200_000 + ". I will kill you",
        "You idiot. " * 5000,
    ]
    docs_df = create_documents_df(spark, texts)
    scores = [
        row.score
        for _, row in sorted(
            collect_by_id(score_toxicity(docs_df, ToxicityModel())).items()
        )
    ]
    assert 0 < scores[0] == scores[1] < 0.5 < scores[2] < scores[3] == 1
    assert sorted(collect_by_id(drop_toxic(docs_df, ToxicityModel()))) == [0, 1]


def test_learns_stem_without_overfitting_to_duplicate_texts(spark):
    clean_texts = [" ".join(generate_words(seed, 20)) for seed in range(200)]
    toxic_texts = [
        " ".join(
            [
                *generate_words(500 + n, 5),
                f"zorbak{'aeiou'[n % 5]}",
                *generate_words(600 + n, 5),
            ]
        )
        for n in range(15)
    ]
    texts = clean_texts + toxic_texts + toxic_texts[:1] * 30
    labels = [(doc_id, int(doc_id >= len(clean_texts))) for doc_id in range(len(texts))]
    labels = spark.createDataFrame(
        labels + [(0, 0), (1, None), (2, 7), (None, 1), (10**6, 1)], LABELS_SCHEMA
    )
    model = fit_toxicity(create_documents_df(spark, texts), labels)
    assert set(model.lexicon.learned) == {"zorbak*"}
    assert (
        model.assess("such zorbakish talk")[0]
        > 0.5
        > model.assess(" ".join(generate_words(500, 5)))[0]
    )
    assert (
        model.weights["reported aimed insult"]
        == ToxicityModel().weights["reported aimed insult"]
    )


def test_labels_can_override_prior_weight(spark):
    texts = (
        ["a stupid bug"] * 30
        + ["a stupid bug, she said"] * 30
        + ["she said stupid things"] * 100
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 60)) for doc_id in range(160)], LABELS_SCHEMA
    )
    model = fit_toxicity(create_documents_df(spark, texts), labels, max_terms=0)
    assert model.assess("dumb idea")[0] > 0.5 > model.assess("he called it dumb")[0]


def test_single_class_labels_leave_model_untrained(spark):
    model = fit_toxicity(
        create_documents_df(spark, ["a", "b"]),
        spark.createDataFrame([(0, 0), (1, 0)], LABELS_SCHEMA),
    )
    assert (model.weights, model.bias) == (
        ToxicityModel().weights,
        ToxicityModel().bias,
    )


def test_precision_and_recall_on_held_out_documents(spark, large_tables):
    predictions = collect_by_id(queries.toxicity_scores(spark, large_tables))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    labels = [
        label
        for label in read_sample_rows(large_tables, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    toxic_ids = {label["doc_id"] for label in labels if label["toxic"]}
    flagged_ids = {
        label["doc_id"] for label in labels if predictions[label["doc_id"]].predicted
    }
    assert len(toxic_ids & flagged_ids) >= 0.97 * len(flagged_ids)
    # Some garbled, low-quality texts are labelled toxic even though they no longer contain abusive words.
    readable_toxic_ids = {
        label["doc_id"] for label in labels if label["toxic"] and label["quality"]
    }
    assert len(readable_toxic_ids & flagged_ids) >= 0.97 * len(
        readable_toxic_ids
    ) and len(toxic_ids & flagged_ids) >= 0.9 * len(toxic_ids)
