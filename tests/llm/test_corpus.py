"""Tests for the table and column contracts shared by all operators, and for the corpus pipeline."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm import bpe, queries_sql, recipes
from tallyline.llm.cli import QUERIES, main
from tallyline.llm.corpus import read_corpus_table
from tallyline.llm.exact_dedup import mark_copies
from tallyline.llm.html_extraction import extract_main_text
from tallyline.llm.jaccard_join import cluster_near_duplicates
from tallyline.llm.line_dedup import remove_repeated_lines
from tallyline.llm.neighbours import find_nearest_neighbours
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.token_store import write_token_store
from tallyline.llm.toxicity import ToxicityModel, score_toxicity
from tallyline.llm.vocabulary import resolve_tokenizer_path
from tallyline.sources.scratch import materialize
from tests.llm.support import generate_words, read_sample_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "row key digit number part count size node tile host template lines spans identity usable branch0 weight0"
    " toxic score clauses Kept keep_id n_lines n_tokens ids decoded epoch start shard block rank class_id"
).split() + ["a b.c"]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def empty_corpus(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{small_tables}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "operator, replaced",
    [
        (mark_copies, {"keep_id", "Kept"}),
        (remove_repeated_lines, {"n_lines"}),
        (extract_main_text, set()),
        (lambda docs: score_toxicity(docs, ToxicityModel()), {"score", "clauses"}),
        (
            lambda docs: count_tokens(
                docs, resolve_tokenizer_path(recipes.BYTE_TOKENIZER)
            ),
            {"n_tokens"},
        ),
        (
            lambda docs: bpe.encode_and_decode(
                docs, resolve_tokenizer_path(recipes.BYTE_TOKENIZER)
            ),
            {"n_tokens", "decoded"},
        ),
    ],
)
def test_extra_columns_pass_through_unless_replaced(spark, operator, replaced):
    df = spark.range(2).selectExpr(
        "id AS doc_id", "'a' AS text", "'b' AS html", "'' AS url"
    )
    result = operator(with_conflicting_columns(df.coalesce(1)))
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    for row in result.collect():
        assert {
            name for name in CONFLICTING_COLUMNS if row.asDict().get(name) != "own"
        } == replaced


def test_fixed_schema_operators_ignore_extra_columns(spark, tmp_path):
    df = spark.range(2).selectExpr(
        "id AS doc_id", "'a' AS text", "id AS vec_id", "array(2F) AS embedding"
    )
    df = with_conflicting_columns(df)
    assert sorted(cluster_near_duplicates(df).collect()) == [(0, 0, 2, 1), (1, 0, 2, 1)]
    assert sorted(find_nearest_neighbours(df, df).collect()) == [
        (0, 1, 1, 4.0),
        (1, 1, 0, 4.0),
    ]
    store = write_token_store(
        df,
        str(tmp_path / "store"),
        resolve_tokenizer_path(recipes.BYTE_TOKENIZER),
        end_id=2,
    )
    assert sorted(store.read(spark).collect()) == [(0, 0, [64, 2]), (1, 2, [64, 2])]


def run_stages(spark, docs, data_dir) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs)
    return results


def test_each_stage_handles_edge_case_rows(spark, empty_corpus):
    long_text = " ".join(generate_words(1, 60_000))
    rows = [
        (1, "I will kill you, you idiot.", "en", "src1", 27)
    ]  # Synthetic toxic example
    rows += [
        (2, None, None, None, None),
        (3, "", "en", "src1", 0),
        (None, "no id", None, None, 5),
    ]
    rows += [(4, long_text, "en", "src1", None)] * 2 + [
        (5, long_text + " more", "de", "src15", None)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    )
    *filtered, mixed, encoded = run_stages(spark, docs, empty_corpus)
    assert all(result.dtypes == docs.dtypes for result in (*filtered, mixed))
    assert [
        Counter(row.doc_id for row in result.collect())
        for result in (*filtered, mixed, encoded)
    ] == [
        Counter(ids)
        for ids in (
            [2, 3, None, 4, 4, 5],
            [3, None, 4, 5],
            [3, None, 4],
            *[[None, None, 4]] * 2,
        )
    ]


def test_each_stage_transforms_sample_documents(spark, small_tables):
    docs = read_corpus_table(spark, small_tables, "documents")
    results = run_stages(spark, docs, small_tables)
    non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        result.collect() for result in results
    )
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_rows(small_tables, "labels")
    }
    counts_before = Counter(labels.values())
    counts_after = Counter(labels.get(row.doc_id) for row in non_toxic)
    assert (
        counts_after[0] >= 0.99 * counts_before[0]
        and counts_after[1] <= 0.1 * counts_before[1]
    )
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in non_toxic}
    )
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(non_toxic)
    assert cluster_near_duplicates(results[2]).filter("n_links > 0").isEmpty()
    assert Counter(row[:5] for row in encoded) == Counter(mixed)
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_cli_exact_duplicates_match_sql_reference(spark, small_tables, tmp_path):
    main(["exact_duplicates", small_tables, str(tmp_path / "out")])
    conn = duckdb.connect()
    conn.read_parquet(f"{small_tables}/documents.parquet").create_view("documents")
    actual = conn.read_parquet(f"{tmp_path}/out/*.parquet").fetchall()
    assert sorted(actual) == sorted(conn.sql(queries_sql.EXACT_DUPLICATES).fetchall())
