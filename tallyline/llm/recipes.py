"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import read_corpus_table
from tallyline.llm.mixing import Level, MixtureConfig
from tallyline.llm.toxicity import ToxicityModel, fit_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 1024

# Hold out the labels of 20% of the documents from training so that accuracy can be measured.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"

# Unlisted sources are web crawls. Sources are weighted equally within a domain and language.
CURATED_SOURCES = {
    "news": ("src10", "src11", "src12", "src13", "src14"),
    "books": ("src15", "src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.2, "books": 0.3}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.01


def build_training_mixture() -> MixtureConfig:
    """Configure a mixture of 80% of the corpus's words by domain, language and source, up to two epochs."""
    domain = F.lit("web")
    for name, sources in CURATED_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    levels = (
        Level.of("domain", domain, DOMAIN_WEIGHTS),
        Level.of("lang", F.col("lang"), LANGUAGE_WEIGHTS, others=OTHER_LANGUAGE_WEIGHT),
        Level("source", F.col("source"), F.lit(1)),
    )
    return MixtureConfig(levels, share=0.8, max_epochs=2, seed=42)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``folder``, excluding the held-out set."""
    return fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(f"NOT {HELD_OUT}")
    )
