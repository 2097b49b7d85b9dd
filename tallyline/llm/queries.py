"""Named queries that run each operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import bpe, recipes
from tallyline.llm.corpus import TEXT, read_corpus_table
from tallyline.llm.exact_dedup import mark_copies
from tallyline.llm.html_extraction import extract_main_text
from tallyline.llm.jaccard_join import cluster_near_duplicates
from tallyline.llm.line_dedup import remove_repeated_lines
from tallyline.llm.mixing import sample_mixture
from tallyline.llm.neighbours import SearchConfig, find_nearest_neighbours
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.token_store import write_token_store
from tallyline.llm.toxicity import score_toxicity
from tallyline.llm.vocabulary import resolve_tokenizer_path
from tallyline.sources.scratch import scratch_folder


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, token counts and checksums."""
    docs = _read_texts(spark, folder)
    tokenizer_path = resolve_tokenizer_path(recipes.WORD_TOKENIZER)
    store = write_token_store(
        docs, scratch_folder(spark), tokenizer_path, recipes.END_OF_DOCUMENT_ID
    )
    return store.read(spark, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    docs = _read_texts(spark, folder).selectExpr(
        "*", f"sha2({TEXT}, 256) AS text_sha256"
    )
    return mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and clause counts, training without the held-out labels."""
    docs = _read_texts(spark, folder)
    return score_toxicity(
        docs, recipes.train_toxicity_model(spark, docs, folder)
    ).selectExpr(
        "doc_id",
        f"{recipes.HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "to_json(clauses) AS clauses",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate spans of three or more lines from documents, keeping the first occurrence."""
    return remove_repeated_lines(_read_texts(spark, folder), window_lines=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the training mixture, returning one row per sampled document and epoch."""
    return sample_mixture(
        read_corpus_table(spark, folder, "documents"), recipes.build_training_mixture()
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing its site's template."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), SearchConfig(neighbours=20)
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        _read_texts(spark, folder), resolve_tokenizer_path(recipes.BYTE_TOKENIZER)
    )
    over_limit = f"n_tokens > {recipes.CONTEXT_TOKENS} AS over_limit"
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _read_texts(spark, folder), resolve_tokenizer_path(recipes.WORD_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on word 5-grams."""
    return cluster_near_duplicates(_read_texts(spark, folder))
