"""Files that tasks write and read themselves, on any storage that pyarrow opens."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs


def open_storage(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path`` and the path on it.  Paths without a scheme and
    ``file:`` paths are on a disk that all executors mount."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


class ReplacedFile:
    """A file that appears under its name when it is complete, so that a task which is run
    again, or twice at once, leaves one whole file."""

    def __init__(self, path: str):
        self.fs, self.path = open_storage(path)
        self.draft = f"{self.path}.{uuid.uuid4().hex}"
        self.fs.create_dir(self.path.rpartition("/")[0], recursive=True)

    def __enter__(self):
        self.out = self.fs.open_output_stream(self.draft, compression=None)
        return self.out

    def __exit__(self, kind, *_) -> None:
        self.out.close()
        if kind is None:
            self.fs.move(self.draft, self.path)
        else:
            self.fs.delete_file(self.draft)
