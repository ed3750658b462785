"""Binary files that Spark tasks write to and read from shared storage."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyarrow import fs


@lru_cache(maxsize=64)
def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def write_new(folder: str, suffix: str, content: bytes) -> str:
    """Writes a file under a new name and returns the name.

    A task that runs again writes another file; only files whose names reach
    the list that the job saves are ever read.
    """
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(content)
    return name


def read_range(folder: str, name: str, start: int = 0, size: int | None = None) -> bytes:
    """``size`` bytes of a file from ``start``, or all from there."""
    store, path = _store(folder)
    with store.open_input_file(f"{path}/{name}") as file:
        file.seek(start)
        return file.read(size) if size is not None else file.read()
