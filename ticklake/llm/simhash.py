"""Group near-duplicates by SimHash fingerprint (Charikar, STOC 2002), using deletion variants to find candidates.

Fingerprints are split into ``d // 2 + 1`` segments, so two within Hamming distance ``d`` differ by at most one bit in
some segment. Fewer segments are longer and so rarely collide by chance. A *cell* is one value of one segment. Each cell
is indexed by its variants with one bit masked, and an equi-join on the variants finds the cells that are one bit apart.
Candidate pairs from those cells, and from within a single cell, are then verified on the full fingerprint.

Skew is handled in three ways. Fingerprints are deduplicated first. A variant belongs to at most two cells, so its join
has no hot key. And a large cell is split into blocks by its *fold*, the XOR of a fingerprint's chunks. Flipping a
fingerprint bit flips one bit of the fold, so a block is compared only with blocks whose fold is within ``d`` bits of
its own. A cell of ``n`` fingerprints thus costs about ``n log^d n`` comparisons, and each pair of blocks emits a
spanning forest instead of all its edges.

The search forces sort-merge joins. Spark estimates a side's size from its stored bytes and ignores that ``explode``
multiplies rows, so it would otherwise treat millions of variants as a small table and try to broadcast them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from ticklake.llm.batches import with_computed_columns
from ticklake.llm.bloom import bloom_filter_predicate
from ticklake.llm.documents import join_lookup, row_key, text_bytes
from ticklake.operators.components import connected_components, spanning_forest
from ticklake.operators.ranking import top_n_per_group
from ticklake.sources.workspace import materialize

SHINGLE_SEED = 42
FINGERPRINTS_PER_BLOCK = 1_024

_COMPARISONS_PER_BATCH = 2**20
# A probe compares one fingerprint with one block.
_PROBES_PER_TASK = 65_536


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Replace ``text`` with its bigint ``fingerprint`` and add ``root``, ``component_id`` and ``component_size``.

    Fingerprints that differ in at most ``max_distance`` bits are connected. ``component_id`` is the smallest ``doc_id``
    in the connected component, and ``root`` the smallest fingerprint. Texts without words have fingerprint zero and are
    treated like any other. Sharing an id does not connect rows, and a component with only null ids has a null id.
    """

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(content, shingle_words) for content in texts.to_pylist()],
                pa.int64(),
            )
        ]

    fingerprinted = materialize(
        with_computed_columns(
            documents, text_bytes(), "fingerprint long", compute_fingerprints
        ).drop("text")
    )
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    distinct_fingerprints = materialize(distinct_fingerprints)
    roots = connected_components(
        find_fingerprint_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, block_size
        )
    )
    with_roots = distinct_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("rows").alias("component_size")
    )
    component_lookup = join_lookup(
        with_roots.select("fingerprint", "root"), col("root"), components
    )
    return join_lookup(fingerprinted, col("fingerprint"), component_lookup)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per group from ``group_near_duplicates``: the one with the smallest id.

    Null ids sort last. Ties on id are broken by a content hash.
    """
    keyed = documents.select("doc_id", "text", row_key().alias("row"))
    groups = group_near_duplicates(keyed, shingle_words, max_distance)
    members = materialize(
        groups.filter(col("component_size") > 1).select("row", "root").distinct()
    )
    representatives = top_n_per_group(
        members, ["root"], [asc_nulls_last("row.doc_id"), "row"]
    )
    duplicates = materialize(
        members.join(representatives.hint("merge"), "row", "left_anti")
    ).hint("merge")
    # Prefilter with a Bloom filter so that documents without near-duplicates skip the shuffle.
    is_candidate = bloom_filter_predicate(row_key(), members.select("row"))
    candidates = documents.filter(is_candidate).select(
        struct("*").alias("document"), row_key().alias("row")
    )
    deduplicated = top_n_per_group(
        candidates, ["row"], [xxhash64(to_json("document"))]
    ).join(duplicates, "row", "left_anti")
    return documents.filter(~is_candidate).union(deduplicated.select("document.*"))


def fingerprint(content: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with too few words forms a single shingle.
    """
    words = content.lower().split()
    shingles = zip(
        *[islice(words, start, None) for start in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = FINGERPRINTS_PER_BLOCK
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    block_pairs = build_candidate_blocks(fingerprints, max_distance, block_size)
    return block_pairs.mapInArrow(
        partial(_verify_candidates, max_distance), "high long, low long"
    )


def build_candidate_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int = FINGERPRINTS_PER_BLOCK
) -> DataFrame:
    """Return block pairs (``lefts``, ``rights``) that cover every pair of fingerprints within ``max_distance``."""
    num_segments = max(2, max_distance // 2 + 1)
    boundaries = [64 * index // num_segments for index in range(num_segments + 1)]
    widths = [high - low for low, high in pairwise(boundaries)]
    # A cell key packs the segment index into the high bits and the segment value into the low 32 bits.
    cell_keys = [
        shiftrightunsigned("fingerprint", low).bitwiseAND(2**width - 1) + (index << 32)
        for index, (low, width) in enumerate(zip(boundaries, widths))
    ]
    members = fingerprints.select(
        "fingerprint", explode(array(*cell_keys)).alias("cell")
    )
    fold_bits = (
        greatest(lit(0), ceil(log2(col("larger.count") / block_size)))
        .cast("int")
        .alias("bits")
    )
    pairs = _cell_pairs(materialize(members.groupBy("cell").count()), widths).select(
        col("smaller.cell").alias("smaller"),
        col("larger.cell").alias("larger"),
        fold_bits,
        "smaller.count",
    )
    folds = sequence(lit(0), _max_xor_fold())
    pairs = materialize(
        pairs.withColumn(
            "flips", F.filter(folds, lambda mask: bit_count(mask) <= max_distance)
        )
    )

    # Split both cells of a pair at the granularity that the larger one needs. Unpaired cells are dropped.
    cell_splits = materialize(
        pairs.select(
            explode(array("smaller", "larger")).alias("cell"), "bits"
        ).distinct()
    )
    blocks = members.join(cell_splits.hint("merge"), "cell").groupBy(
        _block_key("cell", _xor_fold()).alias("block")
    )
    blocks = materialize(blocks.agg(collect_list("fingerprint").alias("fingerprints")))

    # Set the task count explicitly, since the comparisons cost far more than Spark would estimate from the data size.
    num_probes = pairs.agg(F.sum(col("count") * size("flips"))).first()[0] or 0
    num_tasks = min(
        1 + num_probes // _PROBES_PER_TASK,
        int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    fold = col("fold")
    neighbour_fold = col("fold").bitwiseXOR(col("flip"))
    return (
        pairs.withColumn("fold", explode(folds))
        .withColumn("left", _block_key("smaller", fold))
        .join(blocks.toDF("left", "lefts").hint("merge"), "left")
        .withColumn("flip", explode("flips"))
        .filter((col("smaller") != col("larger")) | (fold <= neighbour_fold))
        .select("lefts", _block_key("larger", neighbour_fold).alias("right"))
        .repartition(num_tasks, "right")
        .join(blocks.toDF("right", "rights").hint("merge"), "right")
        .drop("right")
        .coalesce(num_tasks)
    )


def _cell_pairs(cells: DataFrame, widths: list[int]) -> DataFrame:
    """Pair cells one bit apart, and each cell of several fingerprints with itself, as ``smaller`` and ``larger``."""
    width = lit(widths)[shiftright("cell", 32).cast("int")]
    variants = cells.select(
        "cell", "count", explode(sequence(lit(0), width - 1)).alias("bit")
    ).select(
        expr("shiftleft(bigint(bit), 40) | (cell & ~shiftleft(1L, bit))").alias(
            "variant"
        ),
        (getbit("cell", "bit") == 1).alias("hides_one"),
        "count",
    )
    zero_variants = variants.filter(~col("hides_one")).select(
        "variant", col("count").alias("left_count")
    )
    one_variants = variants.filter("hides_one").select(
        "variant", col("count").alias("right_count")
    )
    cell_with_zero = col("variant").bitwiseAND(2**40 - 1)
    cell_with_one = cell_with_zero + expr("shiftleft(1L, int(shiftright(variant, 40)))")
    adjacent_pairs = zero_variants.join(one_variants.hint("merge"), "variant")
    adjacent_pairs = adjacent_pairs.select(
        cell_with_zero, cell_with_one, "left_count", "right_count"
    )
    self_pairs = cells.filter(col("count") > 1).select("cell", "cell", "count", "count")

    pairs = adjacent_pairs.union(self_pairs).toDF(
        "left", "right", "left_count", "right_count"
    )
    sides = [
        struct(col(f"{side}_count").alias("count"), col(side).alias("cell"))
        for side in ("left", "right")
    ]
    return pairs.select(
        least(*sides).alias("smaller"), greatest(*sides).alias("larger")
    )


def _max_xor_fold() -> Column:
    return expr("shiftleft(1L, bits) - 1")


def _xor_fold() -> Column:
    """Split the fingerprint into chunks of ``bits`` bits and XOR them together."""
    fold_sql = "aggregate(sequence(0, 63, bits), 0L, (folded, start) -> folded ^ shiftrightunsigned(fingerprint, start))"
    return when(col("bits") > 0, expr(fold_sql).bitwiseAND(_max_xor_fold())).otherwise(
        0
    )


def _block_key(cell_col: str, fold: Column) -> Column:
    return struct(col(cell_col).alias("cell"), "bits", fold.alias("fold"))


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.zeros((2, 0), np.int64)]
        for left_block, right_block in zip(batch["lefts"], batch["rights"]):
            forests += _iter_spanning_forests(
                left_block.values.to_numpy(),
                right_block.values.to_numpy(),
                max_distance,
            )
        yield pa.record_batch(
            list(spanning_forest(*np.hstack(forests))), ["high", "low"]
        )


def _iter_spanning_forests(
    left_block: np.ndarray, right_block: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield spanning forests of two blocks' matches. Block sizes can be skewed, so batching bounds memory use."""
    batch_size = max(1, _COMPARISONS_PER_BATCH // len(right_block))
    for start in range(0, len(left_block), batch_size):
        left_batch = left_block[start : start + batch_size]
        distances = np.bitwise_count(
            (left_batch[:, None] ^ right_block).view(np.uint64)
        )
        left_idx, right_idx = np.nonzero((distances > 0) & (distances <= max_distance))
        if len(left_idx):
            yield spanning_forest(left_batch[left_idx], right_block[right_idx])
