"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable, as its comments or teasers may be longer than its article. Since pages on
a site share templates, each page votes for the path of its best container, with and without its sibling index, and
then ranks its own containers by the votes for their paths. This supports any number of templates per host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    lower,
    regexp_extract,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from crashline.functions.batches import apply_batched_udf
from crashline.llm.page_layout import PageLayout
from crashline.llm.rows import unique_column_name, with_struct_fields
from crashline.llm.workers import to_utf8_bytes
from crashline.operators.lanes import GROUP_ROWS_COLUMN, KeySalter, with_group_totals
from crashline.session import will_be_broadcast
from crashline.sinks.scratch import materialize, shuffle_cleanup

_CANDIDATES_SCHEMA = "best int, candidates array<struct<number: int, score: double, paths: array<binary>>>"
_EXTRACTION_SCHEMA = "text string, content_path string, by_consensus boolean"

# Pages with the same host and HTML resolve to the same container.
_PAGE_KEYS = ["host", "digest"]
# Sentinel `verdict` for a page where no path has enough votes.
_NO_CONSENSUS = -1


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Add the main `text`, its source `content_path` and a `by_consensus` flag to `pages` (url, html).

    Text is extracted from the non-empty container whose paths have the most votes on the page's host. Every path with
    at least `min_votes` counts. The page's own scores break ties and are the fallback when no path qualifies.
    A headline directly before the container and matching siblings that continue the article body are included.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by \\n.

    Null, empty or boilerplate-only HTML yields empty text and a null path. Pages are never truncated. A page whose
    URL is null or has no host is scored in isolation. Duplicate rows each vote and are all returned. Other columns
    are preserved unless they share a name with an output column. Empty input yields no rows.
    """
    digest = unhex(sha2(to_utf8_bytes("html"), 256))
    keyed_pages = pages.select(
        extract_host(col("url")).alias("host"),
        digest.alias("digest"),
        struct("*").alias("page"),
    )
    with shuffle_cleanup(pages.sparkSession):
        page_candidates = materialize(_build_page_candidates(keyed_pages), "ballots")
        unconfirmed = materialize(
            _find_unconfirmed_pages(page_candidates, min_votes), "verdicts"
        )
    overrides = unconfirmed.drop(GROUP_ROWS_COLUMN)
    if will_be_broadcast(overrides):
        joined = keyed_pages.join(overrides, _PAGE_KEYS, "left")
    else:
        joined = KeySalter(unconfirmed, _PAGE_KEYS).join(
            keyed_pages, overrides, "left", by=xxhash64("page.url")
        )
    verdict_col = unique_column_name(pages, "_verdict")
    extracted = apply_batched_udf(
        _extract, _EXTRACTION_SCHEMA, to_utf8_bytes("html"), col(verdict_col)
    )
    return with_struct_fields(
        joined.select("page.*", col("verdict").alias(verdict_col)), extracted
    ).drop(verdict_col)


def _build_page_candidates(keyed_pages: DataFrame) -> DataFrame:
    """Return each distinct page with its row count (`copies`), its `candidates` and the index of the `best` one."""
    scored = keyed_pages.select(
        *_PAGE_KEYS,
        apply_batched_udf(
            _score_candidates, _CANDIDATES_SCHEMA, to_utf8_bytes("page.html")
        ).alias("ballot"),
    )
    deduplicated = scored.groupBy(*_PAGE_KEYS).agg(
        count("*").alias("copies"), first("ballot").alias("ballot")
    )
    return deduplicated.select(*_PAGE_KEYS, "copies", "ballot.*")


def _find_unconfirmed_pages(page_candidates: DataFrame, min_votes: int) -> DataFrame:
    """Return pages whose best candidate is not confirmed by host consensus.

    `verdict` is the index of the candidate to extract instead, or `_NO_CONSENSUS`. Omitting confirmed pages often
    makes the table small enough to broadcast, which avoids shuffling the HTML.
    """
    candidates = page_candidates.filter("host != ''").select(
        *_PAGE_KEYS, "copies", "best", inline("candidates")
    )
    paths = candidates.withColumn("path", explode("paths")).drop("paths")
    votes = expr("sum(if(number = best, copies, 0)) AS votes")
    eligible_paths = with_group_totals(
        paths, ["host", "path"], votes, having=f"votes >= {max(min_votes, 1)}"
    )
    totals = (
        eligible_paths.repartition(*_PAGE_KEYS)
        .groupBy(*_PAGE_KEYS, "number", "score")
        .agg(F.sum("votes").alias("votes"))
    )
    consensus = totals.groupBy(*_PAGE_KEYS).agg(
        expr("max_by(number, struct(votes, score, -number)) AS chosen")
    )
    unconfirmed = page_candidates.join(
        consensus.hint("merge"), _PAGE_KEYS, "left"
    ).filter("NOT (chosen <=> best)")
    verdict = coalesce("chosen", lit(_NO_CONSENSUS))
    return unconfirmed.select(
        *_PAGE_KEYS, col("copies").alias(GROUP_ROWS_COLUMN), verdict.alias("verdict")
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or `www.`, or an empty string if there is no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return regexp_extract(lower(coalesce(url, lit(""))), pattern, 1)


def _score_candidates(html: bytes) -> tuple[int | None, list[tuple]]:
    layout = PageLayout(html)
    best = layout.best_container()
    candidates = layout.candidates()
    digests = layout.path_digests()
    scored = [
        (index, container.score, digests[container])
        for index, container in enumerate(candidates)
    ]
    return best and candidates.index(best), scored


def _extract(html: bytes, verdict: int | None) -> tuple[str, str | None, bool]:
    layout = PageLayout(html)
    container = (
        layout.best_container()
        if verdict in (None, _NO_CONSENSUS)
        else layout.candidates()[verdict]
    )
    return (
        layout.text_of(container),
        container and container.paths()[0],
        bool(container) and verdict != _NO_CONSENSUS,
    )
