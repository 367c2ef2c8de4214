"""Binary files on whatever file system the shared folder lies, written and read by tasks, and free column names."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; plain absolute paths and ``file:`` URIs are local."""
    local = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(local) if local.startswith("/") else fs.FileSystem.from_uri(uri)


def make_folder(uri: str) -> None:
    system, path = resolve(uri)
    system.create_dir(path, recursive=True)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as it takes not to be a column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
