"""Tests for SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from ticklake.llm import jobs
from ticklake.llm.simhash import (
    build_candidate_blocks,
    drop_near_duplicates,
    find_fingerprint_edges,
    group_near_duplicates,
)
from ticklake.sources.workspace import materialize


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * votes.count("1") > len(votes)] for votes in zip(*hash_bits)),
        2,
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to its connected component as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def components_within_distance(fingerprints, max_distance) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_report_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = to_sorted_tuples(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = components_within_distance(
        [fingerprint for _, fingerprint in doc_fingerprints], 3
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                n
                for n, other in doc_fingerprints
                if other in components[fingerprint] and n is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert_rows_equal(jobs.simhash_components(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("distance", "block_size"),
    [(0, 16), (1, 16), (2, 1), (3, 1), (3, 16), (4, 16), (7, 16)],
)
def test_components_match_brute_force_with_skewed_buckets(spark, distance, block_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(60):
        centre = rng.getrandbits(64)
        for num_flips in (0, distance, distance + 1):
            fingerprints.add(
                centre ^ sum(2**bit for bit in rng.sample(range(64), num_flips))
            )
    # These differ by at most one bit in their upper half, so their buckets must be split into many blocks.
    fingerprints |= {
        rng.getrandbits(8 + 3 * distance) | rng.getrandbits(1) << 63 for _ in range(150)
    }
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    edges_df = find_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        distance,
        block_size,
    )
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == components_within_distance(fingerprints, distance)


def test_skewed_bucket_keeps_all_close_pairs_and_prunes_most_others(spark):
    rng, fingerprints = random.Random(0), set()
    for _ in range(700):
        centre = rng.getrandbits(32)
        fingerprints |= {
            centre,
            centre ^ sum(2**bit for bit in rng.sample(range(33), 3)),
        }
    blocks_df = build_candidate_blocks(
        spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)})),
        3,
        block_size=1,
    )
    candidate_pairs = {
        (min(pair), max(pair))
        for row in blocks_df.toArrow().to_pylist()
        for pair in product(*row.values())
    }
    all_pairs = list(combinations(sorted(fingerprints), 2))
    assert {(a, b) for a, b in all_pairs if (a ^ b).bit_count() <= 3} <= candidate_pairs
    assert len(candidate_pairs) < len(all_pairs) / 5


def test_chunked_block_comparison_preserves_connectivity(spark):
    fingerprints = [
        value
        for n in range(1_000)
        for value in (n * 2_654_435_761 % 2**32, n * 2_654_435_761 % 2**32 ^ 7)
    ]
    edges_df = find_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        3,
        block_size=2_000,
    )
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == components_within_distance(fingerprints, 3)


def test_dense_component_produces_sparse_edge_list(spark):
    fingerprints = list(range(512))
    edges = find_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 3
    ).collect()
    assert len(edges) < 4 * len(fingerprints) and len(
        reference_components(fingerprints, edges)[0]
    ) == len(fingerprints)


def test_edge_search_does_not_broadcast_small_materialized_tables(spark, stored_plans):
    edges_df = materialize(
        find_fingerprint_edges(materialize(spark.range(64).toDF("fingerprint")), 3)
    )
    assert len(reference_components(range(64), edges_df.collect())[0]) == 64
    plans = stored_plans()
    assert "Join [variant" in plans and "Broadcast" not in plans


def test_grouping_ignores_case_whitespace_and_one_extra_word_in_long_text(spark):
    text = generate_text(1, 3_000)
    rows = [
        (4, text),
        (3, text.upper().replace(" ", "\n ")),
        (9, text + " more"),
        (1, generate_text(2, 3_000)),
    ]
    groups_df = group_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        groups_df.select("doc_id", "component_id", "component_size"),
        [(4, 3, 3), (3, 3, 3), (9, 3, 3), (1, 1, 1)],
    )


def test_drop_near_duplicates_keeps_one_row_per_component(odd_documents):
    deduplicated_rows = assert_conflicting_columns_preserved(
        drop_near_duplicates(with_conflicting_columns(odd_documents))
    )
    sorted_rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is None, row[0] or 0),
        reverse=True,
    )
    fingerprints = {text: reference_fingerprint(text) for _, text, *_ in sorted_rows}
    components = components_within_distance(fingerprints.values(), 3)
    min_ids = {
        components[fingerprints[text]]: doc_id for doc_id, text, *_ in sorted_rows
    }
    assert (
        len(deduplicated_rows) == len(min_ids)
        and {
            components[fingerprints[row["text"]]]: row["doc_id"]
            for row in deduplicated_rows
        }
        == min_ids
    )


def test_grouping_preserves_conflicting_columns(odd_documents):
    groups_df = group_near_duplicates(
        with_conflicting_columns(odd_documents, "fingerprint", "root", "component_id")
    )
    assert len(assert_conflicting_columns_preserved(groups_df)) == len(
        make_edge_case_rows()
    )
