"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package.
"""
