"""Split exports of any size into record-aligned chunks, so no task has to hold an entire file in memory.

1. The text is regrouped into blocks of about 1 MB, which are scanned in parallel for record boundaries.
2. Only the scan results, a few hundred bytes per block, are processed sequentially for each file. This resolves
   the actual parser state at the start of each block, and therefore its split offset.
3. The fragments are assembled into chunks, each of which parses as a small file of the same format.
"""

import re
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, octet_length, some, struct

from crashline.functions.batches import limit_arrow_batch_size, map_partition_batches
from crashline.operators.skew import join_lookup
from crashline.sinks.scratch import LARGE_VALUE_OPTIONS, materialize
from crashline.sources.boundaries import SYNTAXES
from crashline.sources.exports import FILE_COLUMNS, FILE_KEY

BLOCK_BYTES = "spark.crashline.blockBytes"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_FILE_STRUCT = "struct<sort_key: string, file_id: bigint, file_name: string, file_size: bigint, format: string>"
_BLOCK_KEY = ("file", "start", "number")
_BLOCKS_SCHEMA = f"""file {_FILE_STRUCT}, start bigint, number int, text binary, size int, first_mark binary,
    scans map<binary, struct<state: binary, climb: int, cuts: map<int, int>>>"""
_FRAGMENTS_SCHEMA = f"""file {_FILE_STRUCT}, start bigint, number int,
    piece bigint, begins_piece boolean, since int, until int, opening binary, closing binary"""


def split_into_chunks(exports: DataFrame, header: Column | None = None) -> DataFrame:
    """Return one row per chunk with its export's FILE_COLUMNS, a zero-based `piece` index and its `body`.

    Every file has at least one chunk. `header` is evaluated on the first chunk and prepended to the others.
    """
    block_bytes = int(exports.sparkSession.conf.get(BLOCK_BYTES, str(1 << 20)))
    exports = exports.withColumn("file", struct(*FILE_COLUMNS))
    if "path" in exports.columns:
        chunks = _cut(_read_file_parts(exports), block_bytes, header).withColumnRenamed(
            "file_name", "path"
        )
        # If a file has grown since it was listed, only its empty placeholder part matches. The next run reprocesses it.
        matched_chunks = join_lookup(
            chunks, exports.select("path", "file_size", "file"), ["path", "file_size"]
        )
        return matched_chunks.select("file.*", "piece", "body")
    defaults = {"body": "string(NULL)", "text": "string(NULL)", "block_id": "0L"}
    exports = exports.withColumns(
        {name: expr(defaults[name]) for name in defaults if name not in exports.columns}
    )
    is_small = (octet_length("body") <= block_bytes).eqNullSafe(True)
    has_small_files, needs_split, min_file_id = exports.agg(
        some(is_small), some(~is_small), F.min("file_id")
    ).first()
    # Unlike the join that excludes already processed files, this filter can be pushed down so scans skip their text.
    exports = exports.filter(col("file_id").isNull() | (col("file_id") >= min_file_id))
    small_files = exports.filter(is_small).selectExpr("file.*", "0L AS piece", "body")
    if not needs_split:
        return small_files
    chunks = _cut(_read_archive_parts(exports.filter(~is_small)), block_bytes, header)
    return small_files.union(chunks) if has_small_files else chunks


def _read_archive_parts(exports: DataFrame) -> DataFrame:
    """Return (file, run, start, text) rows. The rows of a run hold contiguous text and are adjacent and in order."""
    ordered = exports.repartitionByRange(*FILE_KEY, "block_id").sortWithinPartitions(
        *FILE_KEY, "block_id"
    )
    return ordered.selectExpr(
        "file",
        "xxhash64(file) AS run",
        "coalesce(block_id, 0) AS start",
        "binary(coalesce(body, text)) AS text",
    )


def _read_file_parts(listing: DataFrame) -> DataFrame:
    """Read listed files, keyed by path, as (file, run, start, text). Spark's text reader splits them across tasks."""
    paths_by_format = defaultdict(list)
    for path, file_format in listing.select("path", "format").collect():
        paths_by_format[file_format].append(
            _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(path))
        )
    # Start every file with an empty placeholder part, since a file with no lines would otherwise produce no rows.
    parts = listing.selectExpr(
        "path", "file_size", "format", "-1L AS start", "'' AS text"
    )
    for file_format, paths in paths_by_format.items():
        separator = SYNTAXES[file_format].separator
        metadata_columns = (
            "_metadata.file_path",
            "_metadata.file_size",
            lit(file_format),
            "_metadata.file_block_start",
        )
        lines = listing.sparkSession.read.text(paths, lineSep=separator)
        parts = parts.union(
            lines.select(*metadata_columns, concat("value", lit(separator)))
        )
    file_expr = (
        f"cast(struct('', 0, path, file_size, format) AS {_FILE_STRUCT}) AS file"
    )
    return parts.selectExpr(
        file_expr, "xxhash64(path, start) AS run", "start", "binary(text) AS text"
    )


def _cut(parts: DataFrame, block_bytes: int, header: Column | None) -> DataFrame:
    blocks = map_partition_batches(
        parts,
        lambda batches: _scan_blocks(batches, block_bytes),
        _BLOCKS_SCHEMA,
        rows_at_once=8,
    )
    with limit_arrow_batch_size(parts.sparkSession):
        blocks = materialize(blocks, "blocks", **LARGE_VALUE_OPTIONS)
    scan_results = (
        blocks.drop("text").repartition("file").sortWithinPartitions(*_BLOCK_KEY)
    )
    fragments = materialize(
        map_partition_batches(
            scan_results, _plan_fragments, _FRAGMENTS_SCHEMA, rows_at_once=4096
        ),
        "fragments",
    )
    if header is not None:
        headers = _assemble_chunks(blocks, fragments.filter("piece = 0")).select(
            "file", header.cast("binary").alias("header")
        )
        opening = expr("if(begins_piece AND piece > 0, header, opening)")
        fragments = materialize(
            fragments.join(headers, "file").withColumn("opening", opening),
            "headed-fragments",
        )
    return _assemble_chunks(blocks, fragments).select("file.*", "piece", "body")


def _assemble_chunks(blocks: DataFrame, fragments: DataFrame) -> DataFrame:
    fragment_texts = blocks.join(fragments, list(_BLOCK_KEY)).selectExpr(
        *_BLOCK_KEY,
        "piece",
        "concat(opening, substring(text, since + 1, until - since), closing) AS text",
    )
    body = expr("string(listagg(text) WITHIN GROUP (ORDER BY start, number)) AS body")
    return (
        fragment_texts.repartition("file", "piece").groupBy("file", "piece").agg(body)
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple]:
    for _, segments in groupby(_concat_runs(batches), itemgetter("run")):
        first = next(segments)
        syntax = SYNTAXES[first["file"]["format"]]
        for block_index, text in enumerate(
            _rechunk_bytes(
                first["text"], map(itemgetter("text"), segments), block_bytes
            )
        ):
            scans = {}
            for prefix in syntax.states:
                end_state, depth_delta, offsets = syntax.scan(prefix + text)
                scans[prefix] = (
                    end_state,
                    depth_delta,
                    {depth: offset - len(prefix) for depth, offset in offsets.items()},
                )
            yield first["file"], first["start"], block_index, text, len(
                text
            ), text.lstrip()[:1], scans


def _concat_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the first row of each run in a batch, with `text` concatenated across the run's rows."""
    for batch in filter(len, batches):
        run_boundaries = np.flatnonzero(np.diff(batch["run"].to_numpy())) + 1
        for start, end in pairwise([0, *run_boundaries, len(batch)]):
            yield batch[start : start + 1].to_pylist()[0] | {
                "text": b"".join(batch["text"][start:end].to_pylist())
            }


def _rechunk_bytes(
    buffer: bytes, remaining: Iterator[bytes], block_bytes: int
) -> Iterator[bytes]:
    while True:
        *block_starts, tail_start = range(0, max(len(buffer), 1), block_bytes)
        yield from (buffer[start : start + block_bytes] for start in block_starts)
        if (next_bytes := next(remaining, None)) is None:
            yield buffer[tail_start:]
            return
        buffer = buffer[tail_start:] + next_bytes


def _plan_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for file, blocks in groupby(
        (block for batch in batches for block in batch.to_pylist()), itemgetter("file")
    ):
        yield from _plan_file_fragments(file, blocks)


def _plan_file_fragments(file: dict, blocks: Iterator[dict]) -> Iterator[dict]:
    """Yield the byte ranges of a file's blocks that make up each chunk. The first non-blank block is never split."""
    syntax = SYNTAXES[file["format"]]
    state, depth, first_byte, total_bytes, chunk_index, pending = (
        syntax.states[0],
        0,
        b"",
        0,
        0,
        [],
    )

    def add_fragment(
        start: int, end: int, opening: bytes = b"", closing: bytes = b""
    ) -> None:
        position = {
            "piece": chunk_index,
            "begins_piece": not pending,
            "since": start,
            "until": end,
        }
        pending.append(
            {name: block[name] for name in _BLOCK_KEY}
            | position
            | {"opening": opening, "closing": closing}
        )

    for block in blocks:
        scan = dict(block["scans"])[state]
        split_offset = (
            dict(scan["cuts"]).get(syntax.depth - depth) if first_byte else None
        )
        if split_offset is None:
            add_fragment(0, block["size"])
        else:
            opening, closing = syntax.brackets.get(first_byte, (b"", b""))
            add_fragment(0, split_offset, closing=closing)
            yield from pending
            chunk_index, pending = chunk_index + 1, []
            add_fragment(split_offset, block["size"], opening=opening)
        state = scan["state"]
        depth = depth + scan["climb"]
        total_bytes = total_bytes + block["size"]
        first_byte = first_byte or block["first_mark"]
        if state is None:
            break

    # A separator was appended to every line, even a final line that had none. The reader strips any byte order mark.
    if file["file_size"] > 0 and file["file_size"] in (
        total_bytes - 1,
        total_bytes - 1 + len(BOM_UTF8),
    ):
        pending[-1]["until"] -= 1
        depth -= syntax.scan(syntax.states[0] + syntax.separator.encode())[1]
    if state is None or depth != 0:
        # Malformed text may have no further split point. One fragment ending in an invalid byte is enough to reject the file.
        pending = [pending[0] | {"closing": b"\0"}]
    yield from pending
