"""Helpers for replaying a stored log to a stream in batches."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq

from tickloom.sources.inputs import table_path


def write_file_batches(
    data_dir: str, table: str, landing_dir: Path, pieces: int = 3
) -> Iterator[int]:
    """Write the table to ``landing_dir`` in arrival order, yielding the 1-based batch number after each file."""
    log = pq.read_table(table_path(data_dir, table)).sort_by("arrival")
    batch_size = -(-len(log) // pieces)
    landing_dir.mkdir(parents=True, exist_ok=True)
    for batch_index in range(pieces):
        path = landing_dir / f"{batch_index}.parquet"
        pq.write_table(log.slice(batch_index * batch_size, batch_size), path)
        os.utime(path, (path.stat().st_mtime + batch_index,) * 2)
        yield batch_index + 1
