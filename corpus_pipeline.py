"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import bpe, recipes
from tallyline.llm.corpus import read_corpus_table
from tallyline.llm.exact_dedup import drop_exact_duplicates
from tallyline.llm.jaccard_join import drop_near_duplicates
from tallyline.llm.mixing import sample_mixture
from tallyline.llm.toxicity import drop_toxic
from tallyline.llm.vocabulary import resolve_tokenizer_path
from tallyline.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Empty texts are kept."""
    return drop_toxic(docs, recipes.train_toxicity_model(spark, docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the highest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster of similar texts."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, with one row per draw. Documents with no words are excluded."""
    return sample_mixture(docs, recipes.build_training_mixture(), with_epoch=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids (``ids``) and token count (``n_tokens``) to each row."""
    return bpe.encode(docs, resolve_tokenizer_path(recipes.WORD_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
