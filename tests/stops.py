"""Inject a failure at a chosen commit to simulate an application crash."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shirepulse.storage import files


@contextmanager
def stopped_before_writing(part_of_path: str) -> Iterator[None]:
    """Fail the first manifest or table commit whose path contains ``part_of_path``, and assert the block raises."""
    original_write = files.write

    def write_or_fail(uri: str, content: bytes) -> None:
        if part_of_path in uri:
            raise RuntimeError("stopped by the test")
        original_write(uri, content)

    with patch.object(files, "write", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
