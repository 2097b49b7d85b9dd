"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

# Inputs most likely to expose differences between tokenizers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "Hello  world's   end\r\n\n  next line  ",
    "I'LL SAY it's 2024-01-07, won't you?!",
    "before<|endoftext|>after <|startoftext|> <|endoftext|>  <|ENDOFTEXT|> <|endof",
    "cafe\u0301 \u0301x ΟΔΟΣ İstanbul ǅ ß ẞ",
    "a\u00a0 b\u2003\u2003c \u3000 d\x1c e\x85 f\x00g \u200b \u180e h",
    "日本語のテキスト 한국어 🙂🙂 👩‍👩‍👧 \U0001fae9 \U00031350",
    "a" * 5000 + " " + "ab" * 3000 + "=" * 999,
]


def create_documents_df(spark, texts, doc_ids=None, num_partitions=3):
    """Create a DataFrame from ``texts``, with sequential IDs from 0 unless ``doc_ids`` is given."""
    rows = list(zip(range(len(texts)) if doc_ids is None else doc_ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate seeded random words with a very low chance of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfghlmnprst", k=7)) for _ in range(num_words)]


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, id_col="doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
