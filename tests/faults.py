"""Fault injection helpers that fail a job at a chosen point and simulate partial writes."""

from contextlib import contextmanager

import pytest

from tests.builders import write_input_file


@contextmanager
def stopped_at(owner, method, when=lambda *args: True):
    """Make ``owner.method`` fail when its positional arguments satisfy ``when``, and assert that the block raises."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def write_uncommitted_file(output_dir, table_name, rows, partition=""):
    """Simulate a killed writer by leaving a completed task's file from an uncommitted job in ``output_dir``."""
    task_dir = output_dir / "_temporary/0/task_202401080000_0001_m_000000"
    write_input_file(task_dir / partition / "left.parquet", table_name, rows)


def is_writing_to(table_name):
    """Return a ``stopped_at`` predicate that matches ``Table`` method calls on the named table."""
    return lambda table, *_: table.spec.name == table_name
