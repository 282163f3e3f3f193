"""Helpers that temporarily corrupt files to verify that they are not read."""

import os
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path


def _rewrite_preserving_mtime(path: Path, content: bytes) -> None:
    mtime_ns = path.stat().st_mtime_ns
    path.write_bytes(content)
    os.utime(path, ns=(mtime_ns, mtime_ns))


@contextmanager
def unreadable(paths: Iterable[Path]):
    """Temporarily overwrite files with zeros, preserving their sizes and modification times."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        _rewrite_preserving_mtime(path, bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            _rewrite_preserving_mtime(path, content)
