"""Tests for the Arrow batch helpers."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ticklake.llm.batches import (
    CHUNK_SIZE,
    Words,
    iter_chunks,
    pack_binary,
    unpack_binary,
    with_computed_columns,
)

TEXTS = st.lists(
    st.lists(st.sampled_from(b"aZ \t\n\x0b\x0c\r\x00\x1c\x85\xa0\xff")).map(bytes),
    min_size=2,
)


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.binary()).slice(1))
    actual = list(zip(words.owners, words.distinct.take(words.codes).to_pylist()))
    assert actual == [
        (index, word)
        for index, text in enumerate(texts[1:])
        for word in text.lower().split()
    ]


@given(TEXTS)
def test_unpack_and_pack_round_trip(texts):
    assert (
        pack_binary(*unpack_binary(pa.array(texts, pa.binary()).slice(1))).to_pylist()
        == texts[1:]
    )


def test_chunk_size_is_bounded_without_splitting_texts():
    sizes = np.array([0, 3, 4, 4, 25, 0, 1]) * (CHUNK_SIZE // 10)
    chunks = iter_chunks(
        [pa.array([bytes(int(size)) for size in sizes]), pa.array([], pa.binary())]
    )
    assert [len(chunk) for chunk in chunks] == [3, 1, 1, 2]


def test_worker_releases_memory_after_task(spark):
    def get_rss_mb(pid):
        return (
            int(Path(f"/proc/{pid}/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            // 2**20
        )

    def allocate_memory(texts):
        buffers = [pa.repeat(1, 2**17) for _ in range(200)]
        return [
            pa.array([value])
            for value in (os.getpid(), get_rss_mb("self"), len(buffers))
        ]

    df = with_computed_columns(
        spark.range(1, numPartitions=1),
        lit(b"a"),
        "worker long, peak long, taken long",
        allocate_memory,
    )
    (row,) = df.collect()
    assert get_rss_mb(row["worker"]) < row["peak"] - 0.75 * row["taken"]
