"""Test helpers for delivering input in batches and injecting mid-run failures."""

import random
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from callfirst.sources.stored import StoredTable
from tests.awkward_data import SCHEMAS
from tests.support import read_rows, write_parquet


class StreamInputFolder:
    """A streaming source directory that receives a table's rows in randomized batches."""

    def __init__(self, base_dir, data_dir, table_name, parts=3):
        rows = read_rows(data_dir, table_name)
        random.Random(0).shuffle(rows)
        self.path = f"{base_dir}/inbox"
        self._schema = SCHEMAS[table_name]
        self._parts = [rows[i::parts] for i in range(parts)]

    def deliver(self):
        return write_parquet(
            f"{self.path}/{len(self._parts)}.parquet", self._parts.pop(), self._schema
        )


@contextmanager
def stop_before_writing(table_name):
    """Inject a failure just before a job writes to the named stored table, and assert that it raises."""
    original_add = StoredTable.add

    def failing_add(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError("stopped on purpose")
        original_add(table, *args)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(StoredTable, "add", failing_add)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def run_with_restart(input_folder, job, failing_table):
    """Process one batch, fail partway through the second, then deliver the third and restart."""
    input_folder.deliver()
    job()
    input_folder.deliver()
    with stop_before_writing(failing_table):
        job()
    input_folder.deliver()
    return job()
