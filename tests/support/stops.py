"""Fault injection helpers for simulating job crashes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from clipmill.schemas import TableSpec


@contextmanager
def stopped_while_writing(spec: TableSpec) -> Iterator[None]:
    """Inject and expect a crash that leaves the table's data files without a ``_SUCCESS`` marker."""
    original_write = DataFrameWriter.parquet

    def write_with_injected_failure(writer: DataFrameWriter, path: str) -> None:
        should_fail = Path(path).parent.name == spec.name
        if should_fail:
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        original_write(writer, path)
        if should_fail:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="on purpose"
    ):
        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_injected_failure)
        yield
