"""Line-level deduplication using sliding windows of consecutive lines.

A single repeated line is often intentional, such as a heading or a closing bracket. Several in a row
indicate a copied passage. Only window hashes are compared, each window's first occurrence is found
by partial aggregation, and each text is shuffled once, to join it with the spans to remove.
"""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.llm.corpus import DOCUMENT_KEY, TEXT, pack_row, unpack_row
from tallyline.operators.keyed import join_lookup
from tallyline.sources.scratch import materialize

# Use 128 bits in total: a 64-bit hash would collide thousands of times across a trillion windows.
_WINDOW_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from each ``text`` the lines of every window that occurs earlier in the corpus.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Windows skip blank lines, which are removed only when inside a removed window. Occurrences are
    ordered by ``doc_id`` (nulls first, ties broken by text hash) and then by line number, so repeats
    within a document are also removed. Adds ``n_lines``, ``n_removed_lines`` and ``removed_spans``,
    the merged line ranges (zero-based, inclusive).

    All rows are preserved. A null text becomes empty, and a text with fewer lines than a window is
    unchanged. Rows with the same ID and text count as one document and get the same result.
    """
    if window_lines < 1:
        raise ValueError("A window must have at least one line.")
    windows = materialize(_hash_line_windows(docs, window_lines))
    position = "struct(key, first_line)"
    repeated_hashes = (
        windows.groupBy(*_WINDOW_HASH_COLUMNS)
        .agg(*alias_columns(origin=f"min({position})", seen="count(*)"))
        .filter("seen > 1")
    )
    duplicates = join_lookup(
        windows, repeated_hashes, _WINDOW_HASH_COLUMNS, "inner"
    ).filter(f"{position} != origin")
    rows = pack_row(docs, *alias_columns(key=DOCUMENT_KEY))
    cleaned = _remove_spans(join_lookup(rows, _merge_spans(duplicates), ["key"]))
    return unpack_row(cleaned, "text", "n_lines", "n_removed_lines", "removed_spans")


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    indexed_lines = rf"transform(split({TEXT}, '\n'), (line, i) -> struct(i, btrim(line, ' \t\r') AS content))"
    contents = ", ".join(
        f"filled[start + {offset}].content" for offset in range(window_lines)
    )
    window_struct = (
        "struct(filled[start].i AS first_line, closing.i AS last_line,"
        f" xxhash64(1, {contents}) AS high, xxhash64(2, {contents}) AS low)"
    )
    windows = f"transform(slice(filled, {window_lines}, size(filled)), (closing, start) -> {window_struct})"
    lines = docs.select(
        *alias_columns(
            key=DOCUMENT_KEY,
            filled=f"filter({indexed_lines}, line -> line.content != '')",
        )
    )
    return lines.selectExpr("key", f"inline({windows})")


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into ``spans``."""
    span_starts = "filter(sorted, (it, i) -> i = 0 OR it.first_line > get(sorted, i - 1).last_line + 1)"
    span_ends = "filter(sorted, (it, i) -> coalesce(get(sorted, i + 1).first_line > it.last_line + 1, true))"
    spans = f"zip_with({span_starts}, {span_ends}, (a, z) -> struct(a.first_line, z.last_line))"
    return (
        windows.groupBy("key")
        .agg(
            *alias_columns(
                sorted="sort_array(collect_set(struct(first_line, last_line)))"
            )
        )
        .selectExpr("key", f"{spans} AS spans")
    )


def _remove_spans(df: DataFrame) -> DataFrame:
    removed_indices = "flatten(transform(removed_spans, span -> sequence(span.first_line, span.last_line)))"
    retained_indices = f"array_except(sequence(0, size(lines) - 1), {removed_indices})"
    return df.select(
        "row",
        *alias_columns(
            lines=r"split(coalesce(row.text, ''), '\n')",
            removed_spans="coalesce(spans, array())",
        ),
    ).select(
        "row",
        "removed_spans",
        *alias_columns(
            text=rf"array_join(transform({retained_indices}, i -> lines[i]), '\n')",
            n_lines="size(lines)",
            n_removed_lines=f"size({removed_indices})",
        ),
    )
