"""Helpers shared by the corpus operators: shared-storage staging and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.session import work_path


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs a re-read instead of the whole lineage.
    """
    path = work_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_groups(batch: pa.RecordBatch, column: str, chars: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut a batch into runs of rows whose texts hold about ``chars`` characters together.

    Bounds the memory of array work on the texts; a longer text is a run of its own.
    """
    texts = batch.column(column).to_pylist()
    start, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and held + size > chars:
            yield batch.slice(start, i - start), texts[start:i]
            start, held = i, 0
        held += size
    if start < len(texts):
        yield batch.slice(start), texts[start:]
