"""Test the memory usage of Python workers that stay alive on an executor after a corpus job."""

import atexit
import os
import re
import sys
from pathlib import Path

import pytest

from fluebook.llm.batches import map_batches


@pytest.mark.skipif(
    sys.platform != "linux", reason="A process's memory is read from /proc."
)
def test_worker_releases_memory_after_task(spark):
    def get_rss_mb(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            // 1024
        )

    def allocate_memory(batches):
        buffers = [bytearray(b"x") * 50_000 for _ in batches for _ in range(4000)]
        # Keep a few buffers alive after the task, as a cache would, so the heap cannot shrink on its own.
        atexit.register(len, buffers[::-100])
        yield [[os.getpid()], [get_rss_mb(os.getpid())]]

    [(pid, peak_mb)] = map_batches(
        spark.range(1, numPartitions=1), allocate_memory, "pid long, peak_mb long"
    ).collect()
    assert get_rss_mb(pid) < peak_mb - 100
