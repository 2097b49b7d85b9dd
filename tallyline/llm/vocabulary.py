"""Loading and pre-tokenization for byte-level BPE tokenizers.

Normalisation and pre-tokenization depend on Unicode tables, so they are delegated to the
``tokenizers`` library. This is slow on full texts, but most words repeat and can be cached. Texts
are therefore first split into *words*, at boundaries where the library is also known to split.
"""

import json
import os
import re
from collections.abc import Callable

from tokenizers import Tokenizer

from tallyline.llm.workers import MemoCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Characters with the Unicode White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_WITH_LEADING_SPACE = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
_PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

# Normaliser and pre-tokenizer configs of the two common tokenizer types, as serialized in their files.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_STARTS_WORDS = (None, _BYTE_LEVEL | {"use_regex": True})
_LOWER_CASE_WITHOUT_SPACE = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
)

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer_definition(path: str) -> dict:
    """Load a tokenizer JSON file, raising ValueError if it is not plain BPE."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    model = definition["model"]
    if model["type"] != "BPE" or any(map(model.get, _MODEL_OPTIONS)):
        raise ValueError(
            f"{path} must hold a BPE model without {', '.join(_MODEL_OPTIONS)}."
        )
    for token in definition["added_tokens"]:
        is_normalized = token["normalized"] and definition["normalizer"]
        if (
            is_normalized
            or any(map(token.get, _ADDED_TOKEN_OPTIONS))
            or re.search(r"\s", token["content"])
        ):
            raise ValueError(
                f"The added token {token['content']!r} of {path} depends on its context."
            )
    return definition


class Vocabulary:
    """Splits text into words that can be encoded independently, and words into pre-tokens."""

    def __init__(self, definition: dict):
        self.library = Tokenizer.from_str(json.dumps(definition))
        self.library.no_truncation()
        self.library.no_padding()
        self.added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        config = (definition["normalizer"], definition["pre_tokenizer"])
        self._keeps_space = config == _SPACE_STARTS_WORDS
        self._drops_space = config == _LOWER_CASE_WITHOUT_SPACE
        may_match_added_token = any(
            _PLAIN_WORD.fullmatch("a" + token) for token in self.added
        )
        self._has_plain_words = (
            self._keeps_space or self._drops_space
        ) and not may_match_added_token

    def words(self, text: str) -> list[str]:
        """Split ``text`` into words whose concatenated token ids equal those of the full text."""
        if self._drops_space:
            return text.replace("\n", " ").split(" ")
        if self._keeps_space:
            return _WORD_WITH_LEADING_SPACE.findall(text)
        return [text]

    def pre_tokens(self, word: str) -> list[str | int]:
        """Pre-tokenize ``word`` into byte-level strings ready for BPE merging and ids of added tokens."""
        parts = self._added_token.split(word)
        result = self._cut(parts[0])
        for i in range(1, len(parts), 2):
            result += [self.added[parts[i]], *self._cut(parts[i + 1])]
        return result

    def memoized(self, func: Callable[[list[str | int]], bytes | int]) -> MemoCache:
        """Return a cache that maps each word to ``func`` applied to its pre-tokens.

        ``func`` must be additive: ``func(a + b) == func(a) + func(b)``. Most words are Latin letters
        with optional trailing punctuation. These take a fast path that reuses the result for the
        base word, which skips the library's pre-tokenizer.
        """

        def compute(word: str) -> bytes | int:
            plain_match = self._has_plain_words and _PLAIN_WORD.fullmatch(word)
            if not plain_match:
                return func(self.pre_tokens(word))
            letters, punctuation = plain_match.groups()
            base_word = letters.lower().lstrip() if self._drops_space else letters
            if base_word == word:
                return func([word.encode().decode("latin-1").translate(BYTE_SYMBOLS)])
            return cache[base_word] + cache[punctuation]

        cache = MemoCache(compute)
        return cache

    def _cut(self, text: str) -> list[str]:
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer is not None else text
        return [
            pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _build_byte_symbols() -> str:
    """Build the byte-level alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    extra_code_points = iter(range(256, 512))
    visible_bytes = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
    return "".join(
        chr(byte if byte in visible_bytes else next(extra_code_points))
        for byte in range(256)
    )


BYTE_SYMBOLS = _build_byte_symbols()
