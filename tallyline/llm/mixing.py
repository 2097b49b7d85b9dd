"""Sample a corpus to target mixture weights over a hierarchy such as domain, language and source.

A node's token budget is divided among its children by weight. Each child is capped at the tokens
its leaves can supply over the allowed epochs. The excess is redistributed to its siblings by weight,
and to its parent's siblings only when those are all at capacity. Each leaf then samples its documents
in one seeded random order per epoch until its budget is met.

Budgets are computed on one row per node, and each leaf's sampling cutoff is found from histograms,
so no leaf is ever sorted or collected. Texts are shuffled only if there are too many leaves to
broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import is_finite, alias_columns
from tallyline.llm.corpus import TEXT, pack_row, unpack_row
from tallyline.operators.keyed import join_lookup
from tallyline.sources.scratch import materialize

# Low bits of the sampling hash ignored in each histogram pass. The last covers a millionth of a leaf.
HISTOGRAM_SHIFTS = (56, 44, 0)


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the ``branch`` that a document belongs to, and that branch's ``weight``.

    Weights are relative to non-empty siblings, and may depend on the levels above.
    """

    name: str
    branch: Column
    weight: Column

    @classmethod
    def of(
        cls,
        name: str,
        branch: Column,
        weights: Mapping[str, float],
        others: float = 0.0,
    ) -> "Level":
        """Create a level from ``weights``. Each unlisted branch, including null, gets weight ``others``."""
        weight = F.lit(float(others))
        for value, branch_weight in weights.items():
            weight = F.when(branch == value, float(branch_weight)).otherwise(weight)
        return cls(name, branch, weight)


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings. The budget is ``total_tokens`` if set, or else a ``share`` of the corpus's tokens.

    ``tokens`` is a SQL expression for document size and defaults to the word count. For tokenizer
    counts, run :func:`tallyline.llm.token_counts.count_tokens` first and set it to ``n_tokens``.
    """

    levels: Sequence[Level]
    share: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0
    tokens: str = rf"regexp_count({TEXT}, '\\S+')"

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "A mixture needs a level, at least one epoch and a budget that is not negative."
            )

    @property
    def path(self) -> list[str]:
        """The internal branch column names, from root to leaf."""
        return [f"branch{depth}" for depth in range(len(self.levels))]


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, with_epoch: bool = True
) -> DataFrame:
    """Return one row per sampled document and epoch, by default with a zero-based ``epoch`` column.

    Each leaf's sample ends with the document that meets its budget, so it overshoots by less than one
    document. Rows with the same ID and text are sampled together. If the budget exceeds the total
    capacity, every eligible document is sampled ``max_epochs`` times. Null is a valid branch value.
    Documents without tokens, or without a positive weight at every level, are never sampled. The
    result depends on the seed, but not on row order or partitioning.
    """
    sampled = _sample_documents(docs, config)
    return unpack_row(sampled, "epoch") if with_epoch else unpack_row(sampled)


def compute_leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's branches, available ``tokens`` and target ``budget`` for :func:`sample_mixture`."""
    branch_columns = [
        F.col(branch).alias(level.name)
        for branch, level in zip(config.path, config.levels)
    ]
    return _allocate_budgets(_add_sampling_columns(docs, config), config).select(
        *branch_columns, "tokens", "budget"
    )


def _add_sampling_columns(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each document's branches, weights, size and sampling eligibility flag."""
    columns = alias_columns(
        identity=f"xxhash64(doc_id, {TEXT})", size=f"CAST({config.tokens} AS bigint)"
    )
    conditions = ["size > 0"]
    for depth, level in enumerate(config.levels):
        columns += [
            level.branch.alias(f"branch{depth}"),
            level.weight.cast("double").alias(f"weight{depth}"),
        ]
        conditions += [f"weight{depth} > 0", is_finite(f"weight{depth}")]
    return pack_row(docs, *columns).selectExpr(
        "*", f"coalesce({' AND '.join(conditions)}, false) AS usable"
    )


def _sample_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    rows = _add_sampling_columns(docs, config)
    doc_sizes = materialize(rows.drop("row"))
    epochs = materialize(
        _allocate_budgets(doc_sizes, config).select(
            *config.path,
            *alias_columns(full_epochs="budget div tokens", missing="budget % tokens"),
        )
    )
    hash_expr = f"xxhash64({config.seed:d}L, full_epochs, identity)"
    cutoffs = _find_sampling_cutoffs(
        doc_sizes.filter("usable"), epochs.filter("missing > 0"), config.path, hash_expr
    )
    sampling_plan = materialize(join_lookup(epochs, cutoffs, config.path))
    repeat_count = f"if(usable, full_epochs + if({hash_expr} <= last_draw, 1, 0), 0)"
    return join_lookup(rows, sampling_plan, config.path, "inner").selectExpr(
        "row", f"posexplode(array_repeat(true, int({repeat_count}))) AS (epoch, drawn)"
    )


def _allocate_budgets(df: DataFrame, config: MixtureConfig) -> DataFrame:
    path = config.path
    weights = {f"weight{depth}": f"max(weight{depth})" for depth in range(len(path))}
    aggregations = alias_columns(tokens="sum(greatest(size, 0))", **weights)
    leaf_totals = materialize(df.groupBy(*path, "usable").agg(*aggregations))
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = (
            config.share * leaf_totals.selectExpr("coalesce(sum(tokens), 0)").first()[0]
        )

    parents = None
    for depth in range(len(path)):
        nodes = (
            leaf_totals.filter("usable")
            .groupBy(*path[: depth + 1])
            .agg(*alias_columns(tokens="sum(tokens)", weight=f"max(weight{depth})"))
            .selectExpr("*", f"tokens * {config.max_epochs:d} AS capacity")
        )
        children = (
            join_lookup(nodes, parents, path[:depth])
            if depth
            else nodes.withColumn("offer", F.lit(total_budget))
        )
        allocations = _distribute_parent_budget(children, path[:depth])
        parents = allocations.selectExpr(*path[: depth + 1], "budget AS offer")
    return allocations.selectExpr(
        *path, "tokens", "CAST(round(budget) AS bigint) AS budget"
    )


def _distribute_parent_budget(children: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Allocate each parent's budget (``offer``) in proportion to weight, capped at each child's capacity.

    Children saturate in order of capacity per unit weight. Assuming only the preceding children are
    saturated gives a lower bound on the allocation rate, and the maximum of these bounds is exact.
    """
    partition_clause = f"PARTITION BY {', '.join(parent_keys)}" if parent_keys else ""
    ascending_window = (
        f"{partition_clause} ORDER BY capacity / weight, capacity ROWS BETWEEN"
    )
    preceding_capacity = f"coalesce(sum(capacity) OVER ({ascending_window} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    descending_window = f"{partition_clause} ORDER BY capacity / weight DESC, capacity DESC, taken DESC ROWS BETWEEN"
    remaining_weight = (
        f"sum(weight) OVER ({descending_window} UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    return (
        children.selectExpr("*", f"{preceding_capacity} AS taken")
        .selectExpr("*", f"(offer - taken) / {remaining_weight} AS rate")
        .selectExpr(
            "*",
            f"least(capacity, weight * max(rate) OVER ({partition_clause})) AS budget",
        )
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, path: list[str], hash_expr: str
) -> DataFrame:
    """Find the hash cutoff at which each leaf's final epoch meets its remaining token budget (``missing``)."""
    preceding_tokens = (
        f"coalesce(sum(size) OVER (PARTITION BY {', '.join(path)} ORDER BY bin"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    )
    bin_filter = "true"
    for shift in HISTOGRAM_SHIFTS:
        leaves = materialize(
            join_lookup(doc_sizes, leaves, path, "inner")
            .filter(bin_filter)
            .groupBy(
                *path,
                "full_epochs",
                "missing",
                *alias_columns(bin=f"shiftright({hash_expr}, {shift})"),
            )
            .agg(*alias_columns(size="sum(size)"))
            .selectExpr(
                *path,
                "full_epochs",
                "bin",
                "size",
                f"missing - {preceding_tokens} AS missing",
            )
            .filter("missing BETWEEN 1 AND size")
            .selectExpr(*path, "full_epochs", "missing", "bin AS last_bin")
        )
        bin_filter = f"shiftright({hash_expr}, {shift}) = last_bin"
    return leaves.selectExpr(*path, "last_bin AS last_draw")
