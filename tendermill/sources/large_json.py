"""Split JSON files too large for one task into smaller arrays of complete elements, in parallel.

Spark reads a file with the comma as line separator, and each task concatenates its fragments into chunks. Whether a
chunk starts inside a string, and at what nesting depth, is not yet known, so it is scanned for both string states.
Running sums over the scan results give the actual state at each chunk, and so its first comma between two top-level
elements. The file is split at these commas. It is valid if and only if all parts are valid and none is empty.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, try_element_at, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType

from tendermill.operators.joins import lookup, with_group_totals
from tendermill.operators.ordered import ordered, running_sum
from tendermill.operators.shaping import alias_columns
from tendermill.schemas import INT, LONG, STRING, struct
from tendermill.sources.documents import read_documents, register_pickle_by_value
from tendermill.sources.json_files import outline
from tendermill.workspace import stage

register_pickle_by_value(__name__)

# Spark reads thousands of Parquet rows per batch, so chunks and the parts built from them are kept small.
CHUNK_BYTES = 16 << 10

_POSITION_COLUMNS = ("block", "number")
# A chunk's net change in nesting depth, and the offset of its first comma at each depth relative to its start.
_SCAN_RESULT_SCHEMA = struct(deepens=LONG, commas=MapType(LONG, INT))
_CHUNK_SCHEMA = struct(
    file=LONG,
    block=LONG,
    number=LONG,
    content=BinaryType(),
    size=LONG,
    lead=STRING,
    quotes=LONG,
    readings=ArrayType(_SCAN_RESULT_SCHEMA),
)
_PART_SCHEMA = struct(file=LONG, part=LONG, body=STRING, state=STRING, elements=LONG)


def _scan_chunk(content: bytes) -> dict[str, object]:
    """Return a chunk's first character, quote count, and scan results for starting outside and inside a string."""
    codes = np.frombuffer(
        content.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    is_quote = codes == ord('"')
    is_quoted = np.logical_xor.accumulate(is_quote)
    depth_deltas = np.isin(codes, list(b"[{")).astype(np.int8) - np.isin(
        codes, list(b"]}")
    )
    scan_results = []
    for is_syntax in (~is_quoted, is_quoted):
        commas = np.flatnonzero(is_syntax & (codes == ord(",")))
        depths = np.cumsum(depth_deltas * is_syntax, dtype=np.int32)
        levels, first_indices = np.unique(depths[commas], return_index=True)
        scan_results.append(
            (
                int(depth_deltas[is_syntax].sum()),
                list(zip(levels.tolist(), commas[first_indices].tolist())),
            )
        )
    first_char = content.lstrip()[:1].decode("latin-1") or None
    return dict(
        content=content,
        size=len(content),
        lead=first_char,
        quotes=int(is_quote.sum()),
        readings=scan_results,
    )


def _build_chunks(fragments: DataFrame) -> DataFrame:
    """Concatenate comma-separated fragments into chunks. Every chunk but a file's first starts with its comma."""
    schema = to_arrow_schema(_CHUNK_SCHEMA)

    def concat_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_block, chunk_no = None, 0
        for batch in batches:
            files, blocks, values = batch.columns
            chunk_ids = (
                np.cumsum(pc.binary_length(values).to_numpy() + 1) // CHUNK_BYTES
            )
            group_keys = np.stack([files.to_numpy(), blocks.to_numpy(), chunk_ids])
            starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
            chunks = []
            texts = values.to_numpy(zero_copy_only=False)
            for start, stop in pairwise([*starts, len(batch)]):
                file, block = group_keys[:2, start].tolist()
                previous_block, chunk_no = (file, block), (
                    chunk_no + 1 if previous_block == (file, block) else 0
                )
                content = b",".join(
                    ([b""] if block or chunk_no else []) + texts[start:stop].tolist()
                )
                chunks.append(
                    {"file": file, "block": block, "number": chunk_no}
                    | _scan_chunk(content)
                )
            yield pa.RecordBatch.from_pylist(chunks, schema)

    return stage(fragments.mapInArrow(concat_fragments, _CHUNK_SCHEMA), "json-chunks")


def _find_split_points(chunks: DataFrame) -> DataFrame:
    """Return, per chunk, the offset of the comma to split at (``cut``), if any, and the ``part`` it starts in."""
    scan_result = expr("readings[int(quotes_before % 2)]")
    split_offset = try_element_at(scan_result["commas"], 1 - col("depth"))
    scanned = (
        ordered(
            chunks.select("file", *_POSITION_COLUMNS, "quotes", "readings"),
            ["file"],
            _POSITION_COLUMNS,
        )
        .with_preceding(quotes_before=running_sum("quotes"))
        .with_preceding(depth=running_sum(scan_result["deepens"]))
        .with_preceding(part=running_sum(split_offset.isNotNull().cast("long")))
    )
    return scanned.rows.select(
        "file", *_POSITION_COLUMNS, "part", split_offset.alias("cut")
    )


def _shuffle_join(json_df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Force a sort-merge join. JSON compresses so well that Spark might otherwise broadcast it based on file size."""
    return json_df.hint("merge").join(other_df, list(keys))


def _assemble_parts(chunks: DataFrame) -> DataFrame:
    """Assemble each part into a standalone JSON value, with its ``state`` and number of ``elements``."""
    first_char = F.min(when(isnotnull("lead"), F.struct(*_POSITION_COLUMNS, "lead")))[
        "lead"
    ]
    root_types = chunks.groupBy("file").agg(
        first_char.eqNullSafe("{").alias("is_object")
    )
    split_points = with_group_totals(
        lookup(_find_split_points(chunks), root_types, "file"),
        ["file"],
        last_part=count("cut"),
    )
    split_expr = """stack(2,
        part, if(cut IS NULL, content, substring(content, 1, cut)), part + 1, substring(content, cut + 2)
    ) AS (part, content)"""
    chunks_with_splits = _shuffle_join(chunks, split_points, "file", *_POSITION_COLUMNS)
    segments = chunks_with_splits.selectExpr(
        "file", *_POSITION_COLUMNS, "is_object", "last_part", split_expr
    ).dropna()
    concat_expr = "array_join(sort_array(collect_list(struct(block, number, string(content) AS text))).text, '') AS text"
    body_expr = """if(part = 0, '', if(is_object, '{', '[')) || make_valid_utf8(text)
        || if(part = last_part, '', if(is_object, '}', ']')) AS body"""
    parts = (
        segments.groupBy("file", "part", "is_object", "last_part")
        .agg(expr(concat_expr))
        .selectExpr("file", "part", body_expr)
    )
    return stage(
        read_documents(
            parts, lambda rows: ((*row, *outline(row[2])) for row in rows), _PART_SCHEMA
        ),
        "json-parts",
    )


def split_json_files(spark: SparkSession, folder: str, min_bytes: int) -> DataFrame:
    """Split each JSON file larger than ``min_bytes`` into parts with a ``path``, ``records_before`` and ``body``.

    A file that is not a valid array produces one row, with a short placeholder body that fails in the same way. A task
    holds at most one batch of chunks and the largest element in memory.
    """
    fragments = spark.read.text(
        folder, lineSep=",", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    large_file_fragments = fragments.where(col("_metadata.file_size") > min_bytes)
    position_exprs = (
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start",
    )
    chunks = _build_chunks(
        large_file_fragments.selectExpr(*position_exprs, "binary(value)")
    )
    parts = _assemble_parts(chunks)

    file_listing = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    file_listing = file_listing.selectExpr(
        "xxhash64(_metadata.file_path) AS file", "path", "length"
    )
    is_malformed = expr(
        "bool_or(state = 'malformed') OR count(*) > 1 AND min(elements) = 0"
    )
    file_checks = parts.groupBy("file").agg(
        *alias_columns(is_faulty=is_malformed, is_array=expr("bool_and(state = 'ok')"))
    )
    # The text reader drops a byte order mark and a trailing comma. Both are invalid JSON and show as a size mismatch.
    files = file_listing.join(file_checks, "file").join(
        chunks.groupBy("file").agg(F.sum("size").alias("size")), "file"
    )
    placeholder_expr = "CASE WHEN is_faulty OR size != length THEN '' WHEN NOT is_array THEN '{}' END AS stand_in"

    element_counts = ordered(
        parts.select("file", "part", "elements"), ["file"], ["part"]
    )
    part_offsets = element_counts.with_preceding(
        records_before=running_sum("elements")
    ).rows
    selected_parts = lookup(
        part_offsets, files.selectExpr("file", "path", placeholder_expr), "file"
    ).where("stand_in IS NULL OR part = 0")
    output_parts = _shuffle_join(
        parts.select("file", "part", "body"), selected_parts, "file", "part"
    )
    return output_parts.selectExpr(
        "path",
        "int(records_before) AS records_before",
        "coalesce(stand_in, body) AS body",
    )
