"""Opening files of shared folders inside tasks."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import NativeFile, dataset, fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a plain path or any address that Arrow knows) and the path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def open_output(path: str) -> NativeFile:
    store, inner = _locate(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner)


def open_input(path: str) -> NativeFile:
    """A file that can seek."""
    store, inner = _locate(path)
    return store.open_input_file(inner)


def read_table(folder: str) -> pa.Table | None:
    """The Parquet files of a folder; null if it does not exist."""
    store, inner = _locate(folder)
    if store.get_file_info(inner).type == fs.FileType.NotFound:
        return None
    return dataset.dataset(inner, filesystem=store, format="parquet").to_table()
