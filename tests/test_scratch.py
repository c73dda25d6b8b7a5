"""Test that repeated materialization does not accumulate native memory on the driver."""

import re
from pathlib import Path

from tillvoice.sources.scratch import materialize


def get_rss_megabytes(spark) -> float:
    status = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status").read_text()
    return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) / 1024


def test_materialize_returns_freed_native_memory_to_os(spark):
    materialize(spark.range(1))
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 120 << 10
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    addresses = [allocate(block_size) for _ in range(3000)]
    for address in addresses:
        fill(None, address, block_size, 1)
    # Keep some blocks allocated to fragment the heap, so the allocator does not release freed memory on its own.
    in_use = set(addresses[::20])
    for address in set(addresses) - in_use:
        free(address)
    rss_before = get_rss_megabytes(spark)

    materialize(spark.range(1))

    rss_after = get_rss_megabytes(spark)
    for address in in_use:
        free(address)
    assert rss_after < rss_before - 150
