"""Vocabulary for the clause grammar: a small built-in list, plus terms learned from labelled data."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cached_property

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.llm.clause_grammar import PRIOR_ATTACK_WEIGHTS, Symbol
from tallyline.llm.workers import (
    MemoCache,
    broadcast_model,
    distribute_library,
    iter_slices,
)
from tallyline.sources.scratch import materialize

# Punctuation and common words by grammar symbol, in English, German, French and Spanish.
BUILT_IN_TERMS = {
    Symbol.PAUSE: ", ; : but aber sondern mais pero sino",
    Symbol.STOP: ". ! ?",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.REPORTING: (
        "said says wrote writes called calls told claimed shouted quoted"
        " sagte sagt schrieb nannte dit disait écrit traité dijo dice escribió llamó"
    ),
    Symbol.NEGATION: (
        "not no never nobody hardly isn't aren't wasn't weren't don't doesn't won't wouldn't"
        " nicht kein keine nie niemals pas jamais aucun nunca jamás nadie"
    ),
    Symbol.TARGET: (
        "you you're your yourself he's she's they're him her them"
        " du dich dir euch tu toi te vous eres usted ustedes vosotros"
    ),
    Symbol.INTENT: (
        "will i'll we'll gonna going should deserve deserves hope"
        " werde werden sollte vais allons devrait voy vamos debería"
    ),
    Symbol.INTENSIFIER: "absolute complete damn fucking total utter verdammter espèce maldito maldita",
    Symbol.HARM: (
        "kill murder shoot stab strangle hurt burn lynch"
        " töten umbringen erschießen tuer égorger frapper matar matarte golpear"
    ),
    Symbol.INSULT: (
        "idiot idiots moron morons imbecile stupid dumb fool jerk loser losers bastard asshole scumbag"
        " dummkopf trottel arschloch dumm imbécile crétin abruti connard stupide"
        " idiota imbécil estúpido estúpida gilipollas"
    ),
}

# A term is a whole word, or a stem of one of these lengths followed by a "*" wildcard. A stem
# also matches words that were never observed, so its evidence score is discounted.
STEM_LENGTHS = range(8, 3, -1)
STEM_DISCOUNT = 0.8
MIN_CONTEXTS = 3
SIGNIFICANCE = 0.05
ABUSE_PRECISION = 0.98

_WORD_OR_PUNCTUATION = re.compile(r"""\w+(?:'\w+)?|[,;:.!?"“”„«»]""")
_COUNT_SCHEMA = pa.schema(
    {"term": pa.string(), "seen": pa.int64(), "toxic": pa.int64()}
)


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _get_matching_terms(word: str) -> list[str]:
    """Return the terms that match ``word``, most specific first."""
    return [word] + [
        word[:length] + "*" for length in STEM_LENGTHS if length < len(word)
    ]


class Lexicon:
    """Tokenizes text into grammar symbols. A word matching several symbols gets the most severe."""

    def __init__(self, learned_terms: Mapping[str, Symbol]):
        self.learned = dict(learned_terms)
        self._roles = {
            word: symbol
            for symbol, words in BUILT_IN_TERMS.items()
            for word in words.split()
        }
        self._roles |= {
            term: max(symbol, self._roles.get(term, symbol))
            for term, symbol in learned_terms.items()
        }
        self._attacks = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, symbol in self._roles.items():
            if symbol in PRIOR_ATTACK_WEIGHTS:
                self._attacks.add_word(term.removesuffix("*"))
        self._attacks.make_automaton()

    def lines(self, text: str) -> Iterator[list[Symbol]]:
        """Yield the symbols of each line of ``text`` containing an attack term; other lines cannot match."""
        for line in _normalize_text(text).splitlines():
            if next(self._attacks.iter(line), None):
                yield list(
                    map(self._symbols.__getitem__, _WORD_OR_PUNCTUATION.findall(line))
                )

    @cached_property
    def _symbols(self) -> MemoCache:
        return MemoCache(self._symbol)

    def _symbol(self, word: str) -> Symbol:
        return max(
            self._roles.get(term, Symbol.WORD) for term in _get_matching_terms(word)
        )


def learn_terms(examples: DataFrame, max_terms: int) -> dict[str, Symbol]:
    """Learn up to ``max_terms`` terms that predict toxicity from ``examples`` (``text``, ``toxic``).

    A candidate at least halves the probability that an example is non-toxic. Every rare word in a
    duplicated toxic text also passes that test, so a term must occur in several distinct contexts.
    It must also either be the top-scoring candidate in some toxic example, or have no dominant
    context and be statistically significant after correcting for multiple testing.
    """
    spark = examples.sparkSession
    distribute_library(spark)
    base_rate = examples.selectExpr("avg(int(toxic))").first()[0]
    if base_rate in (None, 0, 1):
        return {}
    term_counts = materialize(
        examples.mapInArrow(_count_terms, "term string, seen long, toxic long")
        .groupBy("term")
        .agg(*alias_columns(seen="sum(seen)", toxic="sum(toxic)"))
        .filter(f"seen >= {MIN_CONTEXTS}")
    )
    candidates = {
        row.term: row
        for row in _rank_candidates(term_counts, base_rate).take(max_terms)
    }
    significance_threshold = math.log(max(term_counts.count(), 1) / SIGNIFICANCE)
    term_scores = broadcast_model(
        spark, {term: row.evidence for term, row in candidates.items()}
    )
    context_stats = (
        examples.filter("toxic")
        .mapInArrow(
            lambda batches: _extract_term_occurrences(batches, term_scores.value),
            "term string, setting string, leads boolean",
        )
        .groupBy("term", "setting")
        .agg(*alias_columns(uses="count(*)", leads="any(leads)"))
        .groupBy("term")
        .agg(
            *alias_columns(
                settings="count(*)",
                varied="2 * max(uses) <= sum(uses)",
                leads="any(leads)",
            )
        )
        .filter(f"settings >= {MIN_CONTEXTS}")
    )
    learned_terms = {}
    for stats in context_stats.collect():
        candidate = candidates[stats.term]
        is_significant = candidate.evidence > significance_threshold
        if stats.leads or (stats.varied and is_significant):
            is_abuse = is_significant and candidate.precision >= ABUSE_PRECISION
            learned_terms[stats.term] = Symbol.ABUSE if is_abuse else Symbol.SUSPECT
    return learned_terms


def _rank_candidates(term_counts: DataFrame, base_rate: float) -> DataFrame:
    """Rank candidates by descending ``evidence``, the log-likelihood ratio against the base rate."""
    log_likelihood_ratio = (
        f"toxic * ln(precision / {base_rate}D)"
        f" + coalesce((seen - toxic) * ln((1 - precision) / {1 - base_rate}D), 0)"
    )
    return (
        term_counts.selectExpr("*", "toxic / seen AS precision")
        .filter(f"toxic >= {MIN_CONTEXTS} AND precision >= {(1 + base_rate) / 2}D")
        .selectExpr(
            "*",
            f"({log_likelihood_ratio}) * if(endswith(term, '*'), {STEM_DISCOUNT}D, 1) AS evidence",
        )
        .orderBy(["evidence", "term"], ascending=False)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the distinct words each term matches per example, summed over all and over toxic examples."""
    for batch in iter_slices(batches, rows=2048):
        total_counts, toxic_counts = Counter(), Counter()
        for example in batch.to_pylist():
            words = set(_WORD_OR_PUNCTUATION.findall(_normalize_text(example["text"])))
            total_counts.update(words)
            toxic_counts.update(words if example["toxic"] else ())
        columns = [
            list(total_counts),
            list(total_counts.values()),
            [toxic_counts.get(word, 0) for word in total_counts],
        ]
        word_counts = pa.table(columns, schema=_COUNT_SCHEMA)
        yield from word_counts.to_batches()
        for length in STEM_LENGTHS:
            longer_words = word_counts.filter(
                pc.greater(pc.utf8_length(word_counts["term"]), length)
            )
            stems = pc.utf8_rpad(
                pc.utf8_slice_codeunits(longer_words["term"], 0, length),
                length + 1,
                "*",
            )
            grouped = longer_words.set_column(0, "term", stems).group_by(
                "term", use_threads=False
            )
            stem_counts = grouped.aggregate([("seen", "sum"), ("toxic", "sum")])
            yield from stem_counts.rename_columns(_COUNT_SCHEMA.names).to_batches()


def _extract_term_occurrences(
    batches: Iterator[pa.RecordBatch], term_scores: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    """Emit one occurrence per candidate and example. Each word counts only for its top-scoring term."""
    schema = pa.schema(
        {"term": pa.string(), "setting": pa.string(), "leads": pa.bool_()}
    )
    for batch in iter_slices(batches):
        occurrences = []
        for text in batch["text"].to_pylist():
            words = ["", *_WORD_OR_PUNCTUATION.findall(_normalize_text(text)), ""]
            contexts = {
                max(matching_terms, key=term_scores.get): f"{prev_word} {next_word}"
                for prev_word, word, next_word in zip(words, words[1:], words[2:])
                if (
                    matching_terms := [
                        term
                        for term in _get_matching_terms(word)
                        if term in term_scores
                    ]
                )
            }
            top_term = max(contexts, key=term_scores.get, default=None)
            for term, context in contexts.items():
                occurrences.append(
                    {"term": term, "setting": context, "leads": term == top_term}
                )
        yield pa.RecordBatch.from_pylist(occurrences, schema)
