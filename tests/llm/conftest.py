from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import documents, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_rows(tiny_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{tiny_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def corpus_dir(tmp_path):
    """Return a function that writes documents, with conflicting columns, to a temp directory."""

    def write_documents(rows) -> str:
        with_conflicting_columns(documents(rows)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_documents
