"""Exact deduplication by most-significant-digit radix partitioning.

Documents are grouped by their first chunk of bytes (the radix digit), and each group is split by
successive chunks until it has one document or its texts are exhausted. Raw bytes are compared, so
no hash collision can merge two texts. Most documents are unique after the first chunk, and the
chunk size grows eightfold per pass, so a one-gigabyte text would take nine passes.

Each pass is a count with partial aggregation and a join that adaptive execution can split, so a
large duplicate group never lands in a single task. Passes are written to shared scratch space.
"""

from functools import reduce

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.llm.corpus import pack_row, unpack_row
from tallyline.operators.keyed import join_lookup
from tallyline.sources.scratch import materialize, temporary_tables

CHUNK_GROWTH_FACTOR = 8
MAX_CHUNK_BYTES = 2**30

_TEXT_BYTES = "CAST(coalesce(row.text, '') AS binary)"


def mark_copies(docs: DataFrame, first_digit_bytes: int = 256) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking the largest ``doc_id`` per distinct text as kept.

    Full texts are compared without normalization; null equals empty. All input rows are returned,
    and exactly one per group is marked as kept, even with duplicate rows or ids. Null ids sort
    lowest. ``first_digit_bytes`` only affects performance.
    """
    return unpack_row(
        _group_duplicates(docs, first_digit_bytes), "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(docs: DataFrame, first_digit_bytes: int = 256) -> DataFrame:
    """Return the rows that :func:`mark_copies` marks as kept, with only their original columns."""
    return unpack_row(_group_duplicates(docs, first_digit_bytes).filter("kept"))


def _group_duplicates(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    if chunk_bytes < 1:
        raise ValueError("A digit must have at least one byte.")
    with_prefix = pack_row(docs).selectExpr(
        "row", f"substring({_TEXT_BYTES}, 1, {chunk_bytes}) AS digit"
    )
    shared_prefixes = materialize(
        with_prefix.groupBy("digit").count().filter("count > 1").select("digit")
    )
    unique_docs = with_prefix.join(shared_prefixes, "digit", "left_anti").selectExpr(
        "row", "row.doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    # Materialize so that the generated row ids stay stable under recomputation.
    candidates = materialize(
        with_prefix.join(shared_prefixes, "digit", "left_semi").selectExpr(
            "row", "monotonically_increasing_id() AS number"
        )
    )
    with temporary_tables(docs.sparkSession) as persist_result:
        resolved = candidates.join(
            persist_result(_descend(candidates, chunk_bytes)), "number"
        )
    return unique_docs.union(
        resolved.selectExpr("row", "keep_id", "group_size", "number = part AS kept")
    )


def _descend(candidates: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split ``candidates`` until every row's group is resolved. The first pass rereads the first chunk."""
    unresolved = candidates.selectExpr(
        "number", "row.doc_id AS doc_id", "0L AS part", f"{_TEXT_BYTES} AS rest"
    )
    resolved_dfs = []
    while not resolved_dfs or not unresolved.isEmpty():
        chunk_bytes = min(chunk_bytes * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)
        pass_result = materialize(_split_groups(unresolved, chunk_bytes))
        resolved_dfs.append(
            pass_result.filter("settled").select(
                "number", "part", "keep_id", "group_size"
            )
        )
        unresolved = pass_result.filter("NOT settled")
    return reduce(DataFrame.union, resolved_dfs)


def _split_groups(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each group by the next ``chunk_bytes`` bytes. A group's id is that of the row it would keep."""
    chunked = df.select(
        "number",
        "doc_id",
        "part",
        *alias_columns(
            digit=f"substring(rest, 1, {chunk_bytes})",
            rest=f"substring(rest, {chunk_bytes + 1})",
        ),
    )
    groups = chunked.groupBy("part", "digit").agg(
        *alias_columns(size="count(*)", keeper="max(struct(doc_id, number))")
    )
    is_resolved = f"size IS NULL OR length(digit) < {chunk_bytes}"
    return join_lookup(chunked, groups.filter("size > 1"), ["part", "digit"]).select(
        "number",
        "doc_id",
        *alias_columns(
            part="coalesce(keeper.number, number)",
            keep_id="coalesce(keeper.doc_id, doc_id)",
            group_size="coalesce(size, 1L)",
            settled=f"({is_resolved})",
            rest=f"if({is_resolved}, NULL, rest)",
        ),
    )
