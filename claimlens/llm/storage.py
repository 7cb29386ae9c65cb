"""Tables and binary files under the session's shared folder."""

from __future__ import annotations

import tempfile

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from claimlens.session import work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The copy cuts the lineage, survives lost executors, and gives the planner
    the true size of the table, so it broadcasts only what is small.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def write_file(uri: str, parts) -> None:
    """Write the byte strings ``parts`` to one file on any file system that pyarrow knows."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)


def open_file(uri: str):
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def mapped_file(uri: str) -> np.ndarray:
    """The file's bytes, memory-mapped.

    A file on a remote store is first copied to an unnamed local file, which
    vanishes with the mapping.
    """
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with tempfile.TemporaryFile() as local, store.open_input_stream(path) as remote:
        while piece := remote.read(1 << 24):
            local.write(piece)
        local.flush()
        return np.memmap(local, np.uint8, "r")
