"""Arrow batch processing that keeps Python worker memory from accumulating across stages.

Spark reuses its Python workers, and their allocators retain the memory that tasks free. Without an
explicit release, each worker would stay at its peak memory usage through all later stages.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: transferring one to Python holds several copies of it, all off-heap.
BATCH_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on small batches and release freed memory at the end of each task.

    If ``BATCH_SETTING`` is unset, it is set to ``BATCH_BYTES`` on the session. It is not restored
    afterwards because the result is evaluated lazily.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy allocates through the C library, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
