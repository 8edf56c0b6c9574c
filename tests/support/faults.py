"""Fault injection: fail a job at a chosen point, or corrupt files to verify they are not read."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest


@contextmanager
def stopping(
    owner: object, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or ``after`` a method's nth call, and assert the block raises."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        should_fail = next(call_counter) >= call
        result = None if should_fail and not after else original(*args, **kwargs)
        if should_fail:
            raise OSError("stopped")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite ``files`` with invalid bytes so that any reader of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
