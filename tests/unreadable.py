"""Test helper for verifying that a job does not read certain files."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from os import utime
from pathlib import Path


@contextmanager
def unreadable(folder: str | Path, but: str = "(?!)") -> Iterator[None]:
    """Temporarily corrupt the Parquet files under ``folder``, except those whose path matches the regex ``but``."""
    files = [
        file
        for file in Path(folder).rglob("*.parquet")
        if file.is_file() and not re.search(but, str(file))
    ]
    assert files, f"{folder} has no files to corrupt"
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}

    def overwrite(transform) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            utime(file, ns=(mtime_ns, mtime_ns))

    overwrite(lambda content: b"x" * len(content))
    try:
        yield
    finally:
        overwrite(lambda content: content)
