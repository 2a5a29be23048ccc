"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Seeds are the minimum word k-mer hashes of each sliding window (minimizers), so identical spans share seeds.
2. Each seed is joined to its first occurrence in the corpus. A passage in n documents thus produces n - 1 matches
   per seed rather than n squared.
3. A document's matches with each source are chained in order, with gap costs.
4. Excerpts around the chains are extracted from both documents and aligned word by word, from match to match.
5. A span whose seeds all occur earlier, but not in a single passage, can still be duplicated in a later document. All
   `min_words`-grams in such spans are also hashed and matched, so no exact run of that length remains in two documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from crashline.functions.batches import apply_batched_udf
from crashline.llm.chaining import find_collinear_chains, extend_alignment
from crashline.llm.rows import document_key, with_findings
from crashline.llm.text import (
    covered_count,
    let,
    merge_spans,
    remove_spans,
    span,
    words,
)
from crashline.llm.workers import (
    merge_ranges,
    to_utf8_bytes,
    window_hashes,
    word_hashes,
)
from crashline.operators.lanes import (
    GROUP_ROWS_COLUMN,
    SALT_COLUMN,
    KeySalter,
    with_group_totals,
)
from crashline.sinks.scratch import materialize, shuffle_cleanup

_SEEDS_SCHEMA = "struct<seed: array<bigint>, start: array<int>>"
_REGIONS_SCHEMA = """array<struct<
    excerpts: array<struct<doc_id: bigint, start: int, end: int>>,
    chains: array<struct<excerpt: int, starts: array<int>, source_starts: array<int>>>
>>"""
_PASSAGE_SCHEMA = "struct<start: int, end: int, source_doc_id: bigint, source_start: int, source_end: int, edits: int>"
_RESULT_SCHEMA = f"struct<passages: array<{_PASSAGE_SCHEMA}>, seeds: {_SEEDS_SCHEMA}>"

# Number of excerpt words that count as one shuffled row when estimating skew.
_WORDS_PER_ROW = 150
# A consecutively repeating seed only needs to be kept once per this many words.
_PERIODIC_REPEAT_GAP = 16


@dataclass(frozen=True)
class Excerpt:
    doc_id: int
    start: int
    words: list[bytes]

    @classmethod
    def of(cls, row: dict) -> "Excerpt":
        return cls(row["doc_id"], row["start"], row["words"].lower().split())


@dataclass(frozen=True)
class PassageSearch:
    """Seed-and-extend search for duplicate passages, with its match thresholds and seeding parameters.

    A passage has at least `min_words` words and an edit ratio of at most `edit_rate`, ignoring ASCII case. It is
    guaranteed to contain a seed if `seed_words + window - 1` consecutive words are unchanged.
    """

    min_words: int = 50
    edit_rate: float = 0.2
    seed_words: int = 8
    window: int = 4

    def __post_init__(self):
        if (
            min(self.seed_words, self.window) < 1
            or self.seed_words + self.window - 1 > self.min_words
        ):
            raise ValueError("a window of seeds must fit into min_words")
        if not 0 < self.edit_rate <= 0.4:
            raise ValueError("edit_rate must be above 0 and at most 0.4")

    @property
    def _widest_gap(self) -> int:
        """Maximum distance between the start offsets of adjacent seeds."""
        return max(
            self.window, min(_PERIODIC_REPEAT_GAP, self.min_words - self.seed_words + 1)
        )

    def seeds(self, text: bytes) -> tuple | None:
        hashes = word_hashes(text.lower().split())
        if len(hashes) < self.min_words:
            return None
        kmers = window_hashes(hashes, self.seed_words).view(np.int64)
        windows = sliding_window_view(kmers, self.window)
        starts = np.unique(windows.argmin(axis=1) + np.arange(len(windows))).astype(
            np.int32
        )
        # In repetitive text the same seed recurs every few words. Drop the redundant occurrences.
        seeds = kmers[starts]
        keep_mask = np.ones(len(starts), bool)
        last_kept = 0
        for i in (
            np.flatnonzero((seeds[:-2] == seeds[1:-1]) & (seeds[1:-1] == seeds[2:])) + 1
        ).tolist():
            last_kept = i - 1 if keep_mask[i - 1] else last_kept
            keep_mask[i] = starts[i + 1] - starts[last_kept] > self._widest_gap
        return seeds[keep_mask], starts[keep_mask]

    def regions(
        self,
        doc_id: int,
        starts: list[int],
        source_ids: list[int],
        source_starts: list[int],
    ) -> list[tuple]:
        """Chain a document's matches and group chains with overlapping alignment ranges into regions.

        Each region lists the excerpts it needs, target first. Matches within the same document are not aligned.
        """
        matches_by_source = defaultdict(list)
        for start, source_id, source_start in zip(
            starts, source_ids, source_starts, strict=True
        ):
            matches_by_source[source_id].append((start, source_start))
        chains = [
            (*self._reach(chain, side=0), (source_id, chain))
            for source_id in sorted(matches_by_source)
            for chain in find_collinear_chains(
                matches_by_source[source_id], reward=2 * self.min_words
            )
        ]
        regions = []
        for start, end, region_chains in merge_ranges(chains):
            ranges_by_source, excerpts, indexed_chains = (
                defaultdict(list),
                [(doc_id, start, end)],
                [],
            )
            for source_id, chain in region_chains:
                ranges_by_source[source_id].append((*self._reach(chain, side=1), chain))
            indexed_chains += [
                (None, *zip(*chain, strict=True))
                for _, _, chain in ranges_by_source.pop(doc_id, [])
            ]
            for source_id, ranges in ranges_by_source.items():
                for excerpt_start, excerpt_end, excerpt_chains in merge_ranges(ranges):
                    indexed_chains += [
                        (len(excerpts), *zip(*chain, strict=True))
                        for chain in excerpt_chains
                    ]
                    excerpts.append((source_id, excerpt_start, excerpt_end))
            regions.append((excerpts, indexed_chains))
        return regions

    def align(
        self, target_row: dict, source_rows: list[dict], chains: list[dict]
    ) -> tuple:
        """Align a region's chains, longest first, and return its passages and the hashes of unresolved n-grams."""
        target = Excerpt.of(target_row)
        sources = defaultdict(list)
        for source_row in source_rows:
            sources[source_row["number"]].append(Excerpt.of(source_row))
        passages = []
        covered = np.zeros(len(target.words), bool)
        for chain in sorted(chains, key=lambda chain: -len(chain["starts"])):
            for source in sources[chain["excerpt"]]:
                passages += self._follow(chain, target, source, covered)
        unresolved = self._doubtful_runs(
            np.concatenate([chain["starts"] for chain in chains]) - target.start,
            covered,
        )
        hashes = window_hashes(
            word_hashes(target.words if len(unresolved) else []), self.min_words
        ).view(np.int64)
        return passages, (
            hashes[unresolved],
            (unresolved + target.start).astype(np.int32),
        )

    def _follow(
        self, chain: dict, target: Excerpt, source: Excerpt, covered: np.ndarray
    ) -> Iterator[tuple]:
        """Extend each unaligned match in both directions, yielding passages and marking them in `covered`."""
        aligned_end, diagonal = 0, None
        for start, source_start in zip(
            chain["starts"], chain["source_starts"], strict=True
        ):
            pos, source_pos = match = start - target.start, source_start - source.start
            is_aligned = pos < aligned_end and (
                covered[pos] or source_pos - pos == diagonal
            )
            # A match can only fall outside the excerpts if it came from a different text with the same ID.
            if (
                is_aligned
                or source_pos >= len(source.words)
                or covered[pos:][: self.seed_words + self._widest_gap].all()
            ):
                continue
            left, source_left, left_edits = extend_alignment(
                target.words, source.words, match, -1, 1 / self.edit_rate
            )
            right, source_right, right_edits = extend_alignment(
                target.words, source.words, match, 1, 1 / self.edit_rate
            )
            aligned_end = pos + right
            diagonal = source_pos - pos
            if (
                left + right >= self.min_words
                and not covered[pos - left : pos + right].all()
            ):
                covered[pos - left : pos + right] = True
                source_span = (
                    source.doc_id,
                    source_start - source_left,
                    source_start + source_right,
                )
                yield start - left, start + right, *source_span, left_edits + right_edits

    def _reach(self, chain: list[tuple[int, int]], side: int) -> tuple[int, int]:
        return (
            max(chain[0][side] - self.min_words, 0),
            chain[-1][side] + self.seed_words + self.min_words,
        )

    def _doubtful_runs(
        self, match_starts: np.ndarray, covered: np.ndarray
    ) -> np.ndarray:
        """Return the start offsets of `min_words`-grams that have seed matches throughout but overlap no passage."""
        if len(covered) < self.min_words:
            return np.empty(0, int)
        is_matched = np.zeros(len(covered) - self.seed_words + 1, bool)
        is_matched[match_starts[match_starts < len(is_matched)]] = True
        windows_per_ngram = self.min_words - self.seed_words - self._widest_gap + 2
        has_unmatched_seed = _any_in_window(
            ~_any_in_window(is_matched, self._widest_gap), windows_per_ngram
        )
        return np.flatnonzero(
            ~has_unmatched_seed & ~_any_in_window(covered, self.min_words)
        )


def dedup_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller `doc_id`, keeping the first occurrence.

    Returns every row with updated `text`, its `passages` and a `removed_words` count. Each passage has `start` and
    `end` word offsets (zero-based, end-exclusive), the corresponding source offsets, `source_doc_id` and `edits`.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with a null ID are neither
    modified nor used as sources. Rows that share an ID, including duplicates, are not compared with each other, and
    only passages aligned with a row's own text are removed from it. Other columns pass through unless they share a
    result column's name. Empty input produces empty output.
    """
    findings = (
        find_passages(docs, search)
        .groupBy("document")
        .agg(sort_array(collect_set("passage")).alias("all"))
    )
    return with_findings(docs, findings, _remove_passages)


def find_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return a (document, passage) row for each passage that `dedup_passages` would remove."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), "text", document_key().alias("document")
    )
    with shuffle_cleanup(docs.sparkSession):
        seeds = _explode_seeds(
            texts.select(
                "doc_id",
                apply_batched_udf(
                    search.seeds, _SEEDS_SCHEMA, to_utf8_bytes("text")
                ).alias("seeds"),
            )
        )
        regions = materialize(
            _chain_matches(_match_to_first_occurrence(seeds), search), "regions"
        )
        alignment = apply_batched_udf(
            search.align, _RESULT_SCHEMA, col("own"), col("others"), col("chains")
        )
        aligned = _with_excerpts(regions, texts).select(
            "doc_id", "own.document", alignment.alias("outcome")
        )
        aligned = materialize(
            aligned.select("doc_id", "document", "outcome.*"), "alignments"
        )
        exact_matches = _match_to_first_occurrence(
            _explode_seeds(aligned.drop("passages"))
        )
    return aligned.select("document", explode("passages").alias("passage")).union(
        _merge_exact_passages(exact_matches, search)
    )


def _any_in_window(flags: np.ndarray, size: int) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(flags)])
    return prefix_sums[size:] > prefix_sums[:-size]


def _explode_seeds(df: DataFrame) -> DataFrame:
    return materialize(
        df.select("*", inline(arrays_zip("seeds.seed", "seeds.start"))).drop("seeds"),
        "seeds",
    )


def _match_to_first_occurrence(seeds: DataFrame) -> DataFrame:
    """For seeds shared by multiple documents, join each later occurrence to the `first` one."""
    position = struct("doc_id", "start")
    aggs = F.min(position).alias("first"), F.max("doc_id").alias("last_id")
    return with_group_totals(
        seeds, ["seed"], *aggs, having="last_id > first.doc_id"
    ).filter(position != col("first"))


def _chain_matches(matches: DataFrame, search: PassageSearch) -> DataFrame:
    """Chain matches into (doc_id, region, excerpts, chains) rows. A document has at most one match per word."""
    match = struct(
        "start",
        col("first.doc_id").alias("source"),
        col("first.start").alias("source_start"),
    )
    grouped = matches.groupBy("doc_id").agg(collect_set(match).alias("matches"))
    udf_args = map(
        col, ("doc_id", "matches.start", "matches.source", "matches.source_start")
    )
    regions = posexplode(apply_batched_udf(search.regions, _REGIONS_SCHEMA, *udf_args))
    return grouped.select("doc_id", regions.alias("region", "parts")).select(
        "doc_id", "region", "parts.*"
    )


def _with_excerpts(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each region's target (`own`) and source (`others`) excerpts, shuffling the texts only once."""
    exploded = regions.select(
        struct("doc_id", "region").alias("owner"),
        posexplode("excerpts").alias("number", "of"),
    )
    requests = exploded.select("owner", "number", "of.*")
    group_sizes = requests.groupBy("doc_id").agg(
        expr(f"sum(ceil((end - start) / {_WORDS_PER_ROW})) AS {GROUP_ROWS_COLUMN}")
    )
    salter = KeySalter(group_sizes, ["doc_id"])
    request = struct("owner", "number", "start", "end")
    salted_requests = (
        salter.deal(requests)
        .groupBy("doc_id", SALT_COLUMN)
        .agg(collect_list(request).alias("requests"))
    )
    joined = (
        salter.copy(texts)
        .join(salted_requests.hint("merge"), ["doc_id", SALT_COLUMN])
        .withColumn("words", words(col("text")))
    )

    excerpt_bytes = array_join(
        F.slice("words", col("start") + 1, col("end") - col("start")), " "
    ).cast("binary")
    excerpt = struct(
        "number", "doc_id", "start", "document", excerpt_bytes.alias("words")
    )
    excerpts = joined.select("*", inline("requests")).select(
        "owner.*", excerpt.alias("cut")
    )
    is_target = col("cut.number") == 0
    grouped = excerpts.groupBy("doc_id", "region").agg(
        collect_list(when(is_target, col("cut"))).alias("own"),
        sort_array(collect_list(when(~is_target, col("cut")))).alias("others"),
    )
    chains = regions.select("doc_id", "region", "chains").hint("merge")
    return grouped.join(chains, ["doc_id", "region"]).withColumn("own", explode("own"))


def _merge_exact_passages(exact_matches: DataFrame, search: PassageSearch) -> DataFrame:
    """Merge overlapping exact matches into passages when they have the same source and relative offset."""
    diagonals = (
        exact_matches.filter("doc_id > first.doc_id")
        .groupBy(
            "document",
            col("first.doc_id").alias("source"),
            expr("first.start - start AS shift"),
        )
        .agg(
            collect_set(span(col("start"), col("start") + search.min_words)).alias(
                "runs"
            )
        )
    )
    merged = diagonals.select(
        "document", "source", "shift", inline(merge_spans(col("runs")))
    )
    return merged.select(
        "document",
        expr("struct(start, end, source, start + shift, end + shift, 0)").cast(
            _PASSAGE_SCHEMA
        ),
    )


def _remove_passages(found: Column) -> Column:
    passages = coalesce(found["all"], array())

    def build_fields(spans: Column) -> Column:
        words_with_whitespace = regexp_extract_all("text", lit(r"\s*\S+\s*"), 0)
        deduped_text = array_join(remove_spans(words_with_whitespace, spans), "")
        return struct(
            when(F.size(spans) > 0, deduped_text).otherwise(col("text")).alias("text"),
            passages.alias("passages"),
            covered_count(spans).alias("removed_words"),
        )

    return let(merge_spans(passages), build_fields)
