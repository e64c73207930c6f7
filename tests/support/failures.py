"""Fault injection: fail a job between write and commit, or corrupt files it must not read."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from appmarts.sources.files import Journal


@contextmanager
def stop_before_commit(table_name: str):
    """Fail the first commit to ``table_name`` and assert that the enclosed code raises."""
    original_add = Journal.add

    def add_or_fail(journal: Journal, record: dict) -> None:
        if journal.folder.endswith(f"/{table_name}/_commits"):
            raise InterruptedError("stopped by the test")
        original_add(journal, record)

    with (
        patch.object(Journal, "add", add_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


@contextmanager
def unreadable(folders: list[str]):
    """Within the block, the Parquet files under these folders hold made-up damage."""
    paths = [path for folder in folders for path in Path(folder).rglob("*.parquet")]
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
