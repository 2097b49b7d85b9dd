"""DataFrame transformations.

The top-level modules are domain-agnostic; ``football`` and ``cluster`` build on them. All are
designed for skewed data, where a single key may account for a third of the rows.
"""
