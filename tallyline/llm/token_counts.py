"""Exact token counting that skips BPE merges where possible.

A vocabulary string does not always encode to one token, as the merge rules may split it
differently. Each is therefore encoded once on the driver to find those that do. Executors count
these strings as one token without running BPE.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.decoders import ByteLevel

from tallyline.llm.corpus import TEXT
from tallyline.llm.vocabulary import Vocabulary, read_tokenizer_definition
from tallyline.llm.workers import MemoCache, broadcast_model, iter_slices


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` columns.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that
    appears in the text counts as one. Null and empty texts have size 0. Rows are processed
    independently, without truncation or a shuffle, so duplicate rows are preserved.
    """
    counter = broadcast_model(
        docs.sparkSession, TokenCounter(read_tokenizer_definition(tokenizer_path))
    )

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            yield pa.array(
                [counter.value.count(text) for text in texts.to_pylist()], pa.int64()
            )

    text = F.expr(TEXT)
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text)}
    )


class TokenCounter:
    """Token counter that skips BPE for pre-tokens known to encode to a single token.

    ``whole_pre_tokens`` holds these in the byte-level alphabet. ``whole_words`` holds their
    plain-text forms, which skip the pre-tokenizer as well.
    """

    def __init__(self, definition: dict):
        self._vocabulary = Vocabulary(definition)
        model = definition["model"]
        candidates = {
            token.removesuffix(model["end_of_word_suffix"] or "")
            for token in model["vocab"]
        }
        self.whole_pre_tokens = frozenset(
            string for string in candidates if self._merge(string) == 1
        )
        decode = ByteLevel().decode
        self.whole_words = frozenset(
            word
            for pre_token in self.whole_pre_tokens
            if self._vocabulary.pre_tokens(word := decode([pre_token])) == [pre_token]
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        words = self._vocabulary.words(text)
        other_words = list(filterfalse(self.whole_words.__contains__, words))
        return (
            len(words)
            - len(other_words)
            + sum(map(self._word_counts.__getitem__, other_words))
        )

    @cached_property
    def _word_counts(self) -> MemoCache:
        return self._vocabulary.memoized(self._count_pre_tokens)

    def _count_pre_tokens(self, pre_tokens: list[str | int]) -> int:
        return sum(
            (
                1
                if pre_token in self.whole_pre_tokens or isinstance(pre_token, int)
                else self._merge(pre_token)
            )
            for pre_token in pre_tokens
        )

    def _merge(self, pre_token: str) -> int:
        return len(self._vocabulary.library.model.tokenize(pre_token))
