"""Files that tasks write to and read from storage all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A name no other task attempt uses, its file system and its path there.

    An attempt that dies leaves a file no manifest names, so readers never see it.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = opened(uri)
    if isinstance(store, fs.LocalFileSystem):
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, store, path
