"""Utilities for limiting process memory usage in long-running corpus pipelines."""

import gc
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

BATCH_BYTES = 3 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets a limit.

    Spark defaults to 64 MB, and each task holds several copies of a batch off-heap. The setting is
    not restored afterwards, because it is only read when a returned DataFrame is evaluated.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def release_freed_memory(spark: SparkSession) -> None:
    """Release unused allocator memory from this process and its JVM back to the OS.

    Allocators retain freed memory after fitting a model or planning a long job, and it counts
    towards the container's limit. The JVM is skipped if it doesn't support native heap trimming.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    with suppress(Py4JError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap``.

    The call goes through the ``MBeanServer`` interface because the implementing class is private.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
