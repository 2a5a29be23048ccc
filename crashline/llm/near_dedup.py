"""Near-duplicate document detection with MinHash LSH.

1. Sketch each text in one pass: compute the MinHash signature of its shingles and split it into bands.
2. Link documents with identical shingle sets directly, and pass only the lowest id to the next steps.
3. Label each LSH bucket with its minimum id (the leader), and merge buckets with the same leader into a
   neighbourhood. Documents that share a bucket always share a neighbourhood, without enumerating candidate pairs.
4. Split neighbourhoods into blocks of bounded size. Within a block, compare signatures and verify the candidate
   pairs by exact Jaccard similarity. Each task emits only a spanning forest of the edges.
5. In neighbourhoods with several blocks, compare the documents outside the current largest component with all the
   others, two blocks at a time. This needs no cap on bucket size, and a huge duplicate cluster takes linear work.
6. Compute connected components from the edges with the large-star/small-star algorithm.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from crashline.functions.batches import apply_batched_udf
from crashline.llm.rows import unique_column_name
from crashline.llm.stars import find_min_id_components
from crashline.llm.workers import to_utf8_bytes, window_hashes, word_hashes
from crashline.operators.lanes import (
    GROUP_ROWS_COLUMN,
    SALT_COLUMN,
    KeySalter,
    with_group_totals,
)
from crashline.sinks.scratch import materialize, materialize_with_count

BLOCK_SHINGLES = 1_000_000

# Per-document overhead added to the shingle count, to bound the number of short documents in a block.
_DOCUMENT_WEIGHT = 500
# Document weight that counts as one shuffled row when estimating the cost of replicating a text.
_WEIGHT_PER_ROW = 150
_SHINGLE_BATCH_SIZE = 512
_SIGNATURE_SLACK_SIGMAS = 5


class MinHash:
    """Similarity settings and hash functions for near-duplicate detection.

    A text's shingles are its distinct n-grams of `shingle_words` words, after ASCII lowercasing; a shorter text is one
    shingle. Two texts are linked if the Jaccard similarity of their shingle sets is at least `threshold`. LSH misses
    such a pair with probability (1 - threshold ** band_size) ** bands: by default 3 in a million at the threshold,
    and far less above it. A lower threshold needs smaller bands.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        bands: int = 32,
        band_size: int = 5,
        seed: int = 0,
    ):
        if min(shingle_words, bands, band_size) < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "sizes must be at least 1, and the threshold above 0 and at most 1"
            )
        self.shingle_words = shingle_words
        self.band_size = band_size
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        num_hashes = bands * band_size
        factors, self._offsets = np.random.default_rng(seed).integers(
            1 << 64, size=(2, num_hashes, 1), dtype=np.uint64
        )
        self._factors = factors | np.uint64(1)
        stddev = math.sqrt(num_hashes * threshold * (1 - threshold))
        self._least_agreement = (
            num_hashes * threshold - _SIGNATURE_SLACK_SIGMAS * stddev
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        words = word_hashes(text.lower().split())
        return np.unique(window_hashes(words, min(self.shingle_words, len(words))))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the minimum of each multiply-add-shift hash over the shingles."""
        batches = (
            shingles[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        )
        minima = np.min(
            [(self._factors * batch + self._offsets).min(axis=1) for batch in batches],
            axis=0,
        )
        return minima >> np.uint64(16)

    def sketch(self, text: bytes) -> tuple:
        """Return the text's shingle count, shingle set fingerprint and LSH bucket for each band."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None
        buckets = window_hashes(self.signature(shingles), self.band_size)[
            :: self.band_size
        ]
        return len(shingles), xxhash.xxh3_128_digest(shingles), buckets.astype(np.int64)

    def link(self, tile: pa.Table) -> pa.Table:
        """Cluster (node, text) rows and return an edge from each node to its component's minimum, without self-loops."""
        shingle_sets = [self.shingles(text.as_py()) for text in tile["text"]]
        nodes = tile["node"].to_numpy()[
            [len(shingles) > 0 for shingles in shingle_sets]
        ]
        shingle_sets = [shingles for shingles in shingle_sets if len(shingles)]
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets]
        ).astype(np.uint32)
        roots = nodes.copy()
        for i in range(len(shingle_sets) - 1):
            unconnected = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
            candidates = unconnected[
                (signatures[unconnected] == signatures[i]).sum(axis=1)
                >= self._least_agreement
            ]
            if len(candidates):
                roots_to_merge = roots[
                    [
                        i,
                        *candidates[
                            self._are_similar(
                                shingle_sets[i], [shingle_sets[j] for j in candidates]
                            )
                        ],
                    ]
                ]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table(
            {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
        )

    def _are_similar(
        self, query: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array([len(candidate) for candidate in candidates])
        shingles = np.concatenate(candidates)
        is_shared = (
            query.take(np.searchsorted(query, shingles), mode="clip") == shingles
        )
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return (
            overlap * self.threshold.denominator
            >= (sizes + len(query) - overlap) * self.threshold.numerator
        )


def near_duplicate_components(
    docs: DataFrame,
    minhash: MinHash | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its connected component's minimum id) and `kept`.

    The document with the minimum id in each component is kept. The similarity threshold is inclusive. Null texts and
    texts without words have no shingles and match nothing. Rows with a null id also match nothing and get a null
    component. Rows that share an id count as one document, linked to the matches of any of its texts. Texts are never
    truncated. Columns other than `doc_id` and `text` are ignored. Empty input yields empty output.

    A task holds at most two blocks of about `block_shingles` shingles. This setting does not affect the result.
    """
    minhash = minhash or MinHash()
    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    sketch = apply_batched_udf(
        minhash.sketch,
        "n_shingles bigint, fingerprint binary, buckets array<bigint>",
        col("text"),
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    members = materialize(
        _build_neighbourhoods(valid_sketches, block_shingles), "neighbourhoods"
    )
    # Materialize the texts that have at least one neighbour, so the full corpus is shuffled only once.
    candidates = materialize(
        _with_texts(_tiles_within_blocks(members), texts), "candidates"
    )
    exact_match_edges = _with_group_leader(
        valid_sketches.select("doc_id", "fingerprint"), "fingerprint"
    )
    components = find_min_id_components(
        _link_tiles(candidates, minhash).union(exact_match_edges)
    )

    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        assignments = _tiles_across_blocks(
            _with_component(multi_block_members, components), block_shingles
        )
        assignments, num_assignments = materialize_with_count(assignments, "late-tiles")
        if num_assignments:
            # Salt 0 has exactly one copy of each candidate's text, however many other salts it has.
            tiled_docs = _with_texts(
                assignments, candidates.filter(col(SALT_COLUMN) == 0)
            )
            edges, num_edges = materialize_with_count(
                _link_tiles(tiled_docs, minhash), "late-links"
            )
            components = (
                find_min_id_components(components.union(edges))
                if num_edges
                else components
            )
    labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return the original rows of one document per component, as chosen by `near_duplicate_components`."""
    duplicate_id_col = unique_column_name(docs, "_dropped")
    duplicates = (
        near_duplicate_components(docs, minhash)
        .filter("NOT kept")
        .select(col("doc_id").alias(duplicate_id_col))
    )
    return docs.join(
        duplicates.hint("merge"), col("doc_id") == col(duplicate_id_col), "left_anti"
    )


def _with_group_leader(df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a duplicate key, replacing the key with the group's minimum `doc_id` as `leader`."""
    return with_group_totals(
        df, [key], F.min("doc_id").alias("leader"), having="group_rows > 1"
    ).drop(key)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        components.toDF("doc_id", "component_id").hint("merge"), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _build_neighbourhoods(sketches: DataFrame, block_shingles: int) -> DataFrame:
    """Return (leader, doc_id, weight, blocks) for every document in a leader's buckets, including the leader."""
    distinct_sets = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        (first("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        first("buckets").alias("buckets"),
    )
    doc_buckets = distinct_sets.select(
        "doc_id", "weight", explode("buckets").alias("bucket")
    )
    members = materialize(
        _with_group_leader(doc_buckets, "bucket").distinct(), "members"
    )
    return with_group_totals(
        members, ["leader"], ceil(F.sum("weight") / block_shingles).alias("blocks")
    )


def _block(num_blocks: Column) -> Column:
    """Hash members to blocks differently per neighbourhood, so overlapping ones connect each other's blocks."""
    return pmod(xxhash64("leader", "doc_id"), num_blocks)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Assign members to one tile (comparison group) per block, replicating the leader to every tile."""
    num_blocks = col("blocks")
    is_leader = col("doc_id") == col("leader")
    tiles = when(is_leader, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_block(num_blocks))
    )
    return members.select(
        "doc_id", col("doc_id").alias("node"), "leader", "weight", tiles.alias("tiles")
    )


def _tiles_across_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign members to one tile per block pair, skipping pairs within the neighbourhood's largest component.

    Blocks are reassigned: those outside that component (`loose`) are numbered first, then those inside it (`settled`).
    """
    component_sizes = members.groupBy("leader", "component_id").agg(
        F.sum("weight").alias("weight"), count("*").alias("rows")
    )
    layouts = component_sizes.groupBy("leader").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
        ceil(F.max("weight") / block_shingles).alias("settled"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("loose"),
        F.sum("rows").alias(GROUP_ROWS_COLUMN),
    )
    layouts = materialize(layouts.filter("loose > 0"), "layouts")
    num_outside_blocks = col("loose")
    num_blocks = col("loose") + col("settled")
    in_largest = col("component_id") == col("largest")
    block_id = when(in_largest, num_outside_blocks + _block(col("settled"))).otherwise(
        _block(num_outside_blocks)
    )
    paired_blocks = array_remove(
        sequence(
            lit(0), when(in_largest, num_outside_blocks).otherwise(num_blocks) - 1
        ),
        block_id,
    )
    tiles = transform(
        paired_blocks,
        lambda other: least(block_id, other) * num_blocks + greatest(block_id, other),
    )
    members_with_layout = KeySalter(layouts, ["leader"]).join(members, layouts)
    return members_with_layout.select(
        "doc_id",
        col("component_id").alias("node"),
        "leader",
        "weight",
        tiles.alias("tiles"),
    )


def _with_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each document's text with its tile assignments (`places`).

    The leader of a huge neighbourhood is needed in every block. Its assignments are salted so that no single task
    has to make every copy of its text. Salts are assigned round-robin from 0, so every document has a row with salt 0,
    even one that is salted along with a leader by chance.
    """
    replication_cost = (size("tiles") - 1) * ceil(col("weight") / _WEIGHT_PER_ROW)
    salter = KeySalter(
        assignments.withColumn(GROUP_ROWS_COLUMN, replication_cost), ["doc_id"]
    )
    exploded = assignments.select(
        "doc_id", "node", "leader", posexplode("tiles").alias("turn", "tile")
    )
    salted = salter.deal(exploded, by=col("turn"))
    doc_tiles = salted.groupBy("doc_id", SALT_COLUMN).agg(
        collect_list(struct("leader", "tile", "node")).alias("places")
    )
    return salter.copy(texts.select("doc_id", "text")).join(
        doc_tiles.hint("merge"), ["doc_id", SALT_COLUMN]
    )


def _link_tiles(tiled_docs: DataFrame, minhash: MinHash) -> DataFrame:
    tiles = tiled_docs.select(inline("places"), "text").groupBy("leader", "tile")
    return tiles.applyInArrow(
        lambda tile: minhash.link(tile), "node bigint, component bigint"
    )
