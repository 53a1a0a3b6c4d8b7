"""Fixtures for a directory of corpus tables made up mostly of edge cases. All content is synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelflens.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    passage = generate_text(0, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"\tbefore {passage}\n\nafter ",
        passage.replace(" ", "\r\n"),
        passage.upper(),
    ]
    doc_ids = list(range(-2, len(texts) - 2))
    vectors = [
        [0.5, -0.3],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [0.0, 0.0],
        [0.5, -0.3],
        [-9e3, 7e3],
    ]
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "lang": ["xx" if doc_id % 2 else None for doc_id in doc_ids],
        },
        "benchmark": {
            "item_id": [9, 10, 11, 12, 13],
            "text": [
                generate_text(0, 12),
                generate_text(0, 10),
                "TWO words!",
                "",
                None,
            ],
        },
        "labels": {
            "doc_id": doc_ids,
            "quality": [(1, 0, None)[doc_id % 3] for doc_id in doc_ids],
        },
        "embeddings": {
            "vec_id": range(-20, 60, 10),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    data_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), table_path(data_dir, name))
    return data_dir


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over the realistic sample corpus and the edge-case corpus."""
    return request.getfixturevalue(request.param)
