"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Without training, the model uses its built-in lexicon and weights. Training on labelled documents
learns corpus-specific abusive terms and a weight for each clause pattern.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import alias_columns
from tallyline.llm.clause_grammar import (
    PATTERNS,
    PRIOR_BIAS,
    PRIOR_WEIGHTS,
    Symbol,
    clause_grammar,
)
from tallyline.llm.corpus import TEXT, pack_row, unpack_row
from tallyline.llm.lexicon import Lexicon, learn_terms
from tallyline.llm.workers import broadcast_model, iter_slices
from tallyline.sources.scratch import materialize, temporary_tables

# Strength of the L2 regularisation towards the prior weights (the inverse of the prior variance).
PRIOR_PRECISION = 0.25
NEWTON_STEPS = 100
SHORT_TEXT_CHARS = 1000

PATTERN_NAMES = tuple(pattern.name for pattern in PATTERNS)


class ToxicityModel:
    """Grammar-based classifier with learned terms, plus per-pattern weights and a bias in log-odds.

    Longer texts are more likely to contain false-positive matches; ``length_weight`` can compensate.
    """

    def __init__(
        self,
        learned_terms: Mapping[str, Symbol] | None = None,
        weights: Sequence[float] = PRIOR_WEIGHTS,
        bias: float = PRIOR_BIAS,
        length_weight: float = 0.0,
    ):
        self.lexicon = Lexicon(learned_terms or {})
        self.weights = dict(zip(PATTERN_NAMES, weights))
        self.bias = bias
        self.length_weight = length_weight
        self._grammar = clause_grammar()

    def assess(self, text: str) -> tuple[float, dict[str, int]]:
        """Return the toxicity score of the full text and the number of matching clauses per pattern."""
        line_matches = map(self._grammar.match, self.lexicon.lines(text))
        clause_counts = Counter(
            PATTERN_NAMES[pattern] for matches in line_matches for pattern in matches
        )
        path_weight = sum(
            self.weights[name] * count for name, count in clause_counts.items()
        )
        length_adjustment = self.length_weight * math.log1p(
            len(text) / SHORT_TEXT_CHARS
        )
        return float(_sigmoid(self.bias + length_adjustment + path_weight)), dict(
            clause_counts
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``clauses`` (matching clause count per pattern) columns.

    Scores depend only on the text, which is never truncated. Null and empty texts are scored as
    having no matches. Rows are scored independently without a shuffle, so duplicates are preserved.
    """
    return unpack_row(_apply_model(docs, model), "score", "clauses")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with only the input columns."""
    return unpack_row(_apply_model(docs, model).filter(F.col("score") < threshold))


def _apply_model(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    model_bc = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("score double, clauses map<string, int>")
    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"score": pa.float64(), "clauses": pa.map_(pa.string(), pa.int32())}
        )
        for texts in iter_slices(batches):
            yield pa.array(
                [model_bc.value.assess(text) for text in texts.to_pylist()], result_type
            )

    return pack_row(docs, assess(F.expr(TEXT)).alias("assessment")).select(
        "row", "assessment.*"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Learn terms and weights from the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Uses at most ``max_examples`` labelled documents, sampled by id hash, and learns at most
    ``max_terms`` terms. Other label values and null ids are ignored. An id with conflicting labels
    is treated as toxic, and an id with several texts uses the lexicographically greatest. Returns
    the untrained model unless both classes are present.
    """
    sampled_labels = (
        labels.selectExpr("doc_id", "try_cast(toxic AS int) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_columns(toxic="max(toxic) = 1"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.selectExpr("doc_id", f"{TEXT} AS text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(*alias_columns(text="max(text)"))
        .drop("doc_id")
    )
    with temporary_tables(docs.sparkSession):
        return _fit_model(materialize(examples), max_terms)


def _fit_model(examples: DataFrame, max_terms: int) -> ToxicityModel:
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    learned_terms = learn_terms(examples, max_terms)
    counts = [
        F.coalesce(F.try_element_at("clauses", F.lit(name)), F.lit(0))
        for name in PATTERN_NAMES
    ]
    features = F.array(F.lit(1), F.log1p(F.length("text") / SHORT_TEXT_CHARS), *counts)
    training_rows = (
        score_toxicity(examples, ToxicityModel(learned_terms))
        .select(features, "toxic")
        .collect()
    )
    bias, length_weight, *weights = _fit_weights(
        *map(np.array, zip(*sorted(training_rows)))
    ).tolist()
    return ToxicityModel(learned_terms, weights, bias, length_weight)


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using Newton's method. Unseen patterns keep their prior weights."""
    prior = np.array([PRIOR_BIAS, 0, *PRIOR_WEIGHTS])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits).sum() - labels @ logits
        return log_loss + PRIOR_PRECISION * np.square(weights - prior).sum() / 2

    weights = prior
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + PRIOR_PRECISION * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + PRIOR_PRECISION * np.eye(len(prior)), gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
