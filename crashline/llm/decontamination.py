"""Detect benchmark contamination in training documents using approximate string matching.

An item allowed k edits is split into k + 1 pieces. By the pigeonhole principle, every occurrence contains at least
one unchanged piece. Documents are scanned for the pieces, and the edit distance around each hit is verified with the
bit-parallel algorithm of Myers (1999). The search is exact, and the documents are never shuffled.

Edit distance is measured in words. Matching ignores case, punctuation, whitespace and Unicode compatibility forms.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, sort_array

from crashline.functions.batches import apply_batched_udf
from crashline.llm.rows import unique_column_name
from crashline.llm.workers import (
    merge_ranges,
    to_utf8_bytes,
    window_hashes,
    word_hashes,
)
from crashline.sinks.scratch import materialize

EDIT_RATE = 0.2
MIN_ITEM_WORDS = 5
BLOCK_WORDS = 4_000_000

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, edits: int, item_words: int, end_word: int>>"
)
_FILTER_BITS = 22

# Kana and Chinese characters are written without spaces, so each character is tokenized as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")


def tokenize_normalized(text: bytes) -> list[str]:
    return _WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    )


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the first such end offset.

    Each column of the distance matrix is encoded as two bit vectors marking its positive and negative vertical deltas
    (`vp`, `vn`). `hp` and `hn` mark the horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        best = min(best, (distance, end))
    return best


class PieceIndex:
    """An index of the pieces in a block of benchmark items, stored in flat arrays of about 20 bytes per word."""

    def __init__(
        self, items: Sequence[tuple[int | None, np.ndarray]], edit_rate: float
    ):
        self._item_ids = [item_id for item_id, _ in items]
        self._words = np.concatenate([words for _, words in items])
        self._bounds = np.cumsum([0, *(len(words) for _, words in items)])
        self._budgets = (np.diff(self._bounds) * edit_rate + 1e-9).astype(int)
        self._piece_sizes = set()
        pieces = []
        for item, ((_, words), max_edits) in enumerate(
            zip(items, self._budgets, strict=True)
        ):
            size = len(words) // (max_edits + 1)
            offsets = size * np.arange(max_edits + 1)
            self._piece_sizes.add(size)
            pieces.append(
                (
                    window_hashes(words, size)[offsets],
                    np.full(max_edits + 1, item),
                    offsets,
                )
            )
        hashes, item_indices, offsets = map(np.concatenate, zip(*pieces, strict=True))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._pieces = np.column_stack([item_indices, offsets])[order]
        self._may_hit = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hit[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def leaks(self, text: bytes) -> list[tuple]:
        """Return the best match for each item that occurs in `text` within its maximum edit distance."""
        words = word_hashes(tokenize_normalized(text))
        matches = []
        for item, starts in self._likely_starts(words).items():
            pattern, max_edits = (
                self._words[self._bounds[item] : self._bounds[item + 1]].tolist(),
                self._budgets[item],
            )
            search_ranges = (
                (max(start - max_edits, 0), start + len(pattern) + max_edits, start)
                for start in starts
            )
            occurrences = []
            for range_start, range_end, _ in merge_ranges(search_ranges):
                edits, end = find_best_match(
                    pattern, words[range_start:range_end].tolist()
                )
                occurrences.append((edits, range_start + end))
            edits, end = min(occurrences)
            if edits <= max_edits:
                matches.append((self._item_ids[item], edits, len(pattern), end))
        return matches

    def _likely_starts(self, words: np.ndarray) -> dict[int, set[int]]:
        """Return candidate start offsets for each item with a matching piece, assuming no edits before that piece."""
        starts = defaultdict(set)
        for size in self._piece_sizes:
            windows = window_hashes(words, size)
            positions = np.flatnonzero(
                self._may_hit[windows >> np.uint64(64 - _FILTER_BITS)]
            )
            left, right = (
                np.searchsorted(self._hashes, windows[positions], side)
                for side in ("left", "right")
            )
            for hit in np.flatnonzero(left < right):
                for item, offset in self._pieces[left[hit] : right[hit]].tolist():
                    starts[item].add(int(positions[hit]) - offset)
        return starts


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_words: int = BLOCK_WORDS,
    into: str = "leaks",
) -> DataFrame:
    """Add a sorted array of the `benchmark` items (item_id, text) that occur anywhere in each document's `text`.

    An item of n words is allowed floor(n * edit_rate) word substitutions, deletions or insertions. Each leak contains
    the `item_id`, minimum `edits`, `item_words` and `end_word` of the match; ties go to the first match. Items shorter
    than `min_item_words` words, including null and empty ones, are ignored because they can match by chance.

    The benchmark is broadcast in blocks of `block_words` words, and each additional block costs a pass over `docs`.

    Null and empty texts have no leaks, and long texts are not truncated. Rows are processed independently, so ids may
    be null or duplicated in either input; a duplicate item is reported once. Other columns are preserved, except one
    named `into`, which is overwritten. Empty `docs` yields no rows, and an empty `benchmark` yields no leaks.
    """
    if not 0 <= edit_rate < 1:
        raise ValueError("edit_rate must be at least 0 and below 1")
    docs = docs.withColumn(into, array().cast(_LEAKS_SCHEMA))
    for block_index, items in enumerate(
        _iter_item_blocks(benchmark, max(min_item_words, 1), block_words)
    ):
        docs = materialize(docs, "leaks") if block_index else docs
        block_leaks = apply_batched_udf(
            PieceIndex(items, edit_rate).leaks, _LEAKS_SCHEMA, to_utf8_bytes("text")
        )
        docs = docs.withColumn(into, sort_array(array_union(into, block_leaks)))
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents with benchmark leaks and return the rest unchanged. `options` are passed to `find_leaks`."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        find_leaks(docs, benchmark, into=leaks_col, **options)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _iter_item_blocks(
    benchmark: DataFrame, min_item_words: int, block_words: int
) -> Iterator[list[tuple]]:
    """Yield blocks of (item_id, word hashes), fetching one partition at a time to the driver."""
    block, word_count = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("bigint"), to_utf8_bytes("text")
    ).toLocalIterator():
        words = word_hashes(tokenize_normalized(text))
        if len(words) >= min_item_words:
            block.append((item_id, words))
            word_count += len(words)
        if word_count >= block_words:
            yield block
            block, word_count = [], 0
    if block:
        yield block
