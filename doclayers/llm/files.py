"""Files that tasks write to, and read from, a shared folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

#: Readers of more files than this take several each.
MAX_READERS = 20_000


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w[\w+.-]+:", uri):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri


@contextmanager
def new_file(uri: str) -> Iterator:
    """A stream whose bytes appear under ``uri`` at once, when all are written.

    A task that is run again, or twice at the same time, puts the same whole
    file in the same place.
    """
    system, path = _place(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}.partial"
    with system.open_output_stream(partial) as out:
        yield out
    system.move(partial, path)


def spread(rows: DataFrame, readers: int) -> DataFrame:
    """Deals rows that name files, or parts of them, to so many tasks.

    Such rows are small whatever lies behind them. With a given number of
    partitions Spark doesn't merge them into one task for their size.
    """
    return rows.repartition(max(1, min(readers, MAX_READERS)))


def open_file(uri: str):
    """A seekable stream of an existing file."""
    system, path = _place(uri)
    return system.open_input_file(path)
