"""Extract the main text of web pages by removing each site's template.

Every block of a page is hashed with its full subtree, and the hashes are counted per host.
Subtrees that recur on many of a host's pages form its template and are removed from all of them.

Only hashes are counted, with partial aggregation, so even a host with a third of all pages causes
no skew problem. A template's size is at most the host's mean subtrees per page / ``min_share``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import alias_columns
from tallyline.llm.corpus import pack_row, unpack_row
from tallyline.llm.page_layout import PageLayout
from tallyline.llm.workers import distribute_library, iter_slices
from tallyline.operators.keyed import join_lookup
from tallyline.sources.scratch import materialize

_HOST = "nullif(lower(regexp_extract(trim(url), '^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#]+)')), '')"


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count (``min_pages``) and fraction (``min_share``) of a host's pages for a template subtree.

    Articles quote and copy each other, so paragraphs, headings and whole articles must recur
    on ``min_prose_share`` of the pages. Duplicate pages count once.
    """

    min_pages: int = 3
    min_share: float = 0.2
    min_prose_share: float = 0.8


def extract_main_text(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add the main content of each page's ``html`` as ``text``, and its code point count as ``n_chars``.

    Removes the site template, menus, headers, footers, sidebars, notices, ads, forms and reader
    comments. Decodes character references and collapses whitespace to single spaces. All rows are
    returned, including duplicates. Null, empty or textless HTML yields an empty string, malformed
    HTML is parsed on a best-effort basis, and a page whose ``url`` has no host has no template.
    """
    templates = materialize(find_site_templates(pages, recurrence))

    @F.arrow_udf("string")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(batches):
            rows = batch.to_pylist()
            texts = [
                PageLayout(row["html"] or "").main_text(set(row["template"] or ()))
                for row in rows
            ]
            yield pa.array(texts, pa.string())

    extracted = (
        pack_row(pages, *alias_columns(host=_HOST))
        .join(templates, "host", "left")
        .select(
            "row",
            main_text_udf(F.struct(F.col("row.html").alias("html"), "template")).alias(
                "text"
            ),
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )
    return unpack_row(extracted, "text", "n_chars")


def find_site_templates(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return one row per ``host`` that has a template, with its subtree digests in ``template``."""
    distribute_library(pages.sparkSession)

    @F.arrow_udf("page long, subtrees map<long, boolean>")
    def page_digests_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"page": pa.int64(), "subtrees": pa.map_(pa.int64(), pa.bool_())}
        )
        for batch in iter_slices(batches):
            layouts = map(PageLayout, batch.to_pylist())
            yield pa.array(
                [
                    (layout.digest, list(layout.subtrees().items()))
                    for layout in layouts
                ],
                result_type,
            )

    page_digests = materialize(
        pages.select("html", *alias_columns(host=_HOST))
        .dropna()
        .select("host", page_digests_udf("html").alias("outline"))
        .select("host", "outline.*")
        .dropDuplicates(["host", "page"])
    )
    recurring_subtrees = (
        page_digests.selectExpr("host", "explode(subtrees) AS (digest, is_prose)")
        .groupBy("host", "digest")
        .agg(*alias_columns(seen="count(*)", is_prose="any(is_prose)"))
        .filter(f"seen >= {recurrence.min_pages:d}")
    )
    page_counts = page_digests.groupBy("host").agg(*alias_columns(pages="count(*)"))
    return (
        join_lookup(recurring_subtrees, page_counts, ["host"], "inner")
        .filter(
            f"seen / pages >= if(is_prose, {recurrence.min_prose_share}D, {recurrence.min_share}D)"
        )
        .groupBy("host")
        .agg(*alias_columns(template="collect_list(digest)"))
    )
