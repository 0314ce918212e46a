"""Fixtures for data directories that hold the corpus tables instead of the tick datasets."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, make_edge_case_rows, table

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def _write_corpus(tmp_path_factory, document_rows, labels, embeddings) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    pq.write_table(table(document_rows), directory / "documents.parquet")
    for name, schema, rows in [
        ("labels", LABELS_SCHEMA, labels),
        ("embeddings", EMBEDDINGS_SCHEMA, embeddings),
    ]:
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    labels = [
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
        (40, 0),
        (41, 1),
        *[(n, 0) for n in range(5, 20)],
    ]
    embeddings = [
        (0, [1, 0]),
        (1, [1, 1]),
        (100, None),
        (200, [0, 0]),
        (300, [math.nan, 1]),
        (None, [1, 0]),
    ]
    return _write_corpus(tmp_path_factory, make_edge_case_rows(), labels, embeddings)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return _write_corpus(tmp_path_factory, [], [], [])


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_documents(spark):
    return documents(spark, make_edge_case_rows())
