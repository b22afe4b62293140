"""Extract the main text of web pages using per-host voting on the content path.

Scoring a page in isolation can fail when a short article sits next to long secondary content. Since a site uses
few templates, each page votes for the path of its best container and is then extracted from the top-ranked
selected path it contains. Only vote counts are shuffled, after partial aggregation, so large hosts stay cheap.
"""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.llm.frames import settle
from gradeworks.llm.html_blocks import Page
from gradeworks.operators.joins import join_lookup

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.25
) -> DataFrame:
    """Return the ``paths`` per ``host`` that meet both vote thresholds, ordered by descending votes, then by path."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1.")

    def find_best_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            containers = (Page(html.as_py() or "").best() for html in html_batch)
            yield pa.array(
                [container and container.path for container in containers], pa.string()
            )

    best_path = F.arrow_udf(find_best_paths, "string").asNondeterministic()("html")
    page_paths_df = pages.select(_extract_host().alias("host"), best_path.alias("path"))
    votes_df = settle(page_paths_df.dropna().groupBy("host", "path").count())
    host_totals_df = settle(votes_df.groupBy("host").agg(F.sum("count").alias("cast")))
    candidates_df = join_lookup(
        votes_df.filter(F.col("count") >= min_votes), host_totals_df, ["host"]
    )
    selected_df = candidates_df.filter(F.col("count") >= min_share * F.col("cast"))
    ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("count"), "path")))
    return selected_df.groupBy("host").agg(ranked_paths["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.25
) -> DataFrame:
    """Add ``text``, the article extracted from each full ``html`` document, and its source ``content_path``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed.
    Blocks are joined with a single space, and whitespace within them is collapsed.

    A page falls back to its own best container if its ``url`` has no host or it contains none of the host's
    paths from :func:`select_content_paths`. Null HTML, or HTML without text, yields empty text and a null path.
    Every row votes and is extracted, including duplicates. Existing columns are preserved unless an output
    column has the same name.
    """

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for html_batch, paths_batch in batches:
            articles = [
                _extract_article(html.as_py() or "", paths.as_py() or ())
                for html, paths in zip(html_batch, paths_batch)
            ]
            yield pa.array(
                articles, pa.struct({"text": pa.string(), "content_path": pa.string()})
            )

    host_col, paths_col = (f"_{name}_{uuid.uuid4().hex}" for name in ("host", "paths"))
    host_paths_df = settle(
        select_content_paths(pages, min_votes, min_share).toDF(host_col, paths_col)
    )
    extract_udf = F.arrow_udf(
        extract_batches, "text string, content_path string"
    ).asNondeterministic()
    extracted_df = join_lookup(
        pages.withColumn(host_col, _extract_host()), host_paths_df, [host_col]
    ).withColumn(paths_col, extract_udf("html", paths_col))
    return extracted_df.withColumns(
        {name: F.col(paths_col)[name] for name in ("text", "content_path")}
    ).drop(host_col, paths_col)


def _extract_host() -> Column:
    return F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit(""))


def _extract_article(html: str, paths: Sequence[str]) -> tuple[str, str | None]:
    page = Page(html)
    container = next(filter(None, map(page.best, [*paths, None])), None)
    return (page.text(container), container.path) if container else ("", None)
