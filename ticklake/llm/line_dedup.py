"""Remove lines that repeat across documents, such as menus, footers and licence notices.

Most lines are unique, and shuffling them would cost as much as shuffling the corpus. Instead, seen-once and seen-twice
Bloom filters are built over the line hashes, and only candidate lines that match the second filter are shuffled.
Candidates are compared by text, so neither a false positive nor a hash collision removes a line.

A few *common* (boilerplate) lines occur in a large fraction of documents. Their owner ids are sent to every task, which
drops the duplicates map-side. This keeps hot keys out of the join and most documents out of the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    transform,
)

from ticklake.llm.batches import to_list_array, summarise_texts, with_computed_columns
from ticklake.llm.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    bloom_filter_predicate,
    build_duplicate_filter,
)
from ticklake.llm.documents import row_key, text, text_bytes, unique_column_name
from ticklake.sources.workspace import materialize

# A common line accounts for at least 1 / MAX_COMMON_LINES of all candidate lines, so their keys total at most 16 MB.
MAX_COMMON_LINES = 16_384
_MAX_COMMON_LINE_BYTES = 1_024
_MIN_COMMON_COUNT = 8


def drop_duplicate_lines(
    documents: DataFrame,
    min_length: int = 10,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_common_lines: int = MAX_COMMON_LINES,
) -> DataFrame:
    """Remove lines owned by another document from ``text``, and add ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and ASCII letters
    lowercased. A key of at least ``min_length`` code points is owned by the smallest ``doc_id`` that contains it.
    The owner keeps all its lines with that key, and they are dropped from every other document.

    A null or empty text counts as one empty line, and a text with every line dropped becomes empty. Rows that share an
    id count as one document, so duplicate rows do not cause lines to be dropped. Null ids sort last.
    """
    row_col = unique_column_name(documents, "row")
    dropped_col = unique_column_name(documents, "dropped")
    candidates = _find_candidate_lines(documents, min_length, max_filter_bytes)
    owners = _resolve_line_owners(candidates)
    is_frequent = (col("lines") >= _MIN_COMMON_COUNT) & (
        col("lines") * max_common_lines >= candidates.count()
    )
    common_lines = materialize(
        owners.filter(is_frequent & (length("key") <= _MAX_COMMON_LINE_BYTES))
    )
    rare_lines = candidates.join(broadcast(common_lines), "key", "left_anti")
    lines_to_drop = materialize(
        _find_lines_to_drop(rare_lines, owners).toDF(row_col, dropped_col)
    )
    # Only documents that may have a rare line to drop are shuffled for the join.
    maybe_affected = bloom_filter_predicate(row_key(), lines_to_drop.select(row_col))
    annotated = (
        documents.filter(maybe_affected)
        .join(lines_to_drop.hint("merge"), row_key() == col(row_col), "left")
        .drop(row_col)
    )
    annotated = annotated.unionByName(
        documents.filter(~maybe_affected), allowMissingColumns=True
    )
    return _rewrite_text(
        _add_common_lines(annotated, dropped_col, common_lines, min_length), dropped_col
    )


def _find_candidate_lines(
    documents: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return ``row``, ``line_no`` and ``key`` for every repeated line, plus a few Bloom filter false positives."""

    def hash_lines(chunks: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [_hashes(_extract_long_lines(texts, min_length)[2])] for texts in chunks
        )

    hashes = materialize(
        summarise_texts(documents, text_bytes(), "hash long", hash_lines)
    )
    find_candidates = partial(
        _find_chunk_candidates,
        build_duplicate_filter(hashes, max_filter_bytes),
        min_length,
    )
    schema = "suspects array<struct<line_no: int, key: binary>>"
    with_candidates = with_computed_columns(
        documents.select(row_key().alias("row"), "text"),
        text_bytes(),
        schema,
        find_candidates,
    )
    return materialize(with_candidates.select("row", inline("suspects")))


def _extract_long_lines(
    texts: pa.Array, min_length: int
) -> tuple[list[int], list[int], list[bytes]]:
    """Return the text index, line number and key of each line that is long enough to be deduplicated."""
    text_indices, line_numbers, keys = [], [], []
    for text_index, content in enumerate(texts.to_pylist()):
        for line_no, key in enumerate(map(bytes.strip, content.lower().split(b"\n"))):
            # A code point has at most four bytes, so only short keys need decoding.
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                text_indices.append(text_index)
                line_numbers.append(line_no)
                keys.append(key)
    return text_indices, line_numbers, keys


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)).view(
        np.int64
    )


def _find_chunk_candidates(
    repeats: BloomFilter, min_length: int, texts: pa.Array
) -> list[pa.Array]:
    text_indices, line_numbers, keys = _extract_long_lines(texts, min_length)
    is_candidate = repeats.may_hold(_hashes(keys))
    lines = pa.StructArray.from_arrays(
        [pa.array(line_numbers, pa.int32()), pa.array(keys, pa.binary())],
        ["line_no", "key"],
    )
    return [_group_lines_by_text(lines, is_candidate, text_indices, len(texts))]


def _group_lines_by_text(
    lines: pa.Array, mask: np.ndarray, text_indices: list[int], texts: int
) -> pa.ListArray:
    return to_list_array(
        lines.filter(mask),
        np.bincount(np.array(text_indices, np.int64)[mask], minlength=texts),
    )


def _resolve_line_owners(candidates: DataFrame) -> DataFrame:
    """Return the ``owner`` and ``lines`` count of each repeated ``key``. Using min pre-aggregates hot keys map-side."""
    key_stats = candidates.groupBy("key").agg(
        F.min("row.doc_id").alias("owner"), count("*").alias("lines")
    )
    return materialize(key_stats.filter(col("lines") > 1))


def _find_lines_to_drop(candidates: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the ``dropped`` line numbers per ``row``. Both inputs grow with the corpus, so neither is broadcast."""
    duplicates = candidates.join(owners.hint("merge"), "key").filter(
        ~col("row.doc_id").eqNullSafe(col("owner"))
    )
    return duplicates.groupBy("row").agg(collect_set("line_no").alias("dropped"))


def _add_common_lines(
    documents: DataFrame, dropped_col: str, common_lines: DataFrame, min_length: int
) -> DataFrame:
    """Append the line numbers of common lines owned by another document to the nullable array ``dropped_col``."""
    common_table = common_lines.toArrow()
    common_col = unique_column_name(documents, "common")
    common_keys = common_table["key"].combine_chunks().cast(pa.binary())
    owners = common_table["owner"].combine_chunks()

    def find_common_lines(texts: pa.Array) -> list[pa.Array]:
        text_indices, line_numbers, keys = _extract_long_lines(texts, min_length)
        key_indices = pc.index_in(pa.array(keys, pa.binary()), common_keys)
        lines = pa.StructArray.from_arrays(
            [pa.array(line_numbers, pa.int32()), owners.take(key_indices)],
            ["line_no", "owner"],
        )
        return [
            _group_lines_by_text(
                lines,
                key_indices.is_valid().to_numpy(zero_copy_only=False),
                text_indices,
                len(texts),
            )
        ]

    schema = f"{common_col} array<struct<line_no: int, owner: {common_lines.schema['owner'].dataType.simpleString()}>>"
    common_dropped = F.filter(
        common_col, lambda line: ~line["owner"].eqNullSafe(col("doc_id"))
    )["line_no"]
    all_dropped = concat(
        coalesce(dropped_col, array().cast("array<int>")), common_dropped
    )
    return (
        with_computed_columns(documents, text_bytes(), schema, find_common_lines)
        .withColumn(dropped_col, all_dropped)
        .drop(common_col)
    )


def _rewrite_text(documents: DataFrame, dropped_col: str) -> DataFrame:
    lines_col = unique_column_name(documents, "lines")
    retained_line_numbers = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_col
    )
    output_columns = {
        "text": array_join(
            transform(retained_line_numbers, lambda line_no: col(lines_col)[line_no]),
            "\n",
        ),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": size(dropped_col).cast("long"),
    }
    return (
        documents.withColumn(lines_col, split(text(), "\n"))
        .withColumns(output_columns)
        .drop(lines_col, dropped_col)
    )
