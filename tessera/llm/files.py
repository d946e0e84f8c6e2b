"""Whole files that tasks write to and read from a folder shared by all executors."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri)) if re.match(r"\w+:/", uri) else (fs.LocalFileSystem(), uri)


def write_file(uri: str, data: bytes) -> None:
    """Write a file so that it appears complete or not at all; a repeated task replaces it."""
    system, path = _located(uri)
    folder, _, name = path.rpartition("/")
    system.create_dir(folder, recursive=True)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part, compression=None) as out:
        out.write(data)
    system.move(part, path)


def read_file(uri: str) -> bytes:
    system, path = _located(uri)
    with system.open_input_stream(path, compression=None) as file:
        return file.read()
