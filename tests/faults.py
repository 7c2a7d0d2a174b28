"""Fault injection for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

from levybook import files


@contextmanager
def stop_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between the data write and the commit to ``table``, and assert that the enclosed job fails.

    The first ``after`` commits to the table succeed.
    """
    original_create_text = files.create_text
    commit_counter = count()

    def failing_create_text(spark, path, text):
        if f"/{table}/commits/" in path and next(commit_counter) >= after:
            raise RuntimeError("stopped on purpose")
        original_create_text(spark, path, text)

    with mock.patch.object(files, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
