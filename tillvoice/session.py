"""SparkSession setup and recommended configuration for the library's jobs."""

from collections.abc import Mapping
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins and writes rely on AQE to split skewed partitions and choose broadcasts from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text analysis is CPU-intensive, so even a small shuffle is worth spreading across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Lets streams and repeated steps reuse their generated code instead of compiling it for every batch.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tillvoice", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. The master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one process's memory and disks."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def release_freed_memory(spark: SparkSession) -> None:
    """Trim the driver JVM's native heap, returning freed memory to the operating system.

    Compiling Spark's planner briefly uses hundreds of megabytes off-heap. The C allocator retains that memory, so in
    a job with many steps it counts against the container's limit. This is a no-op on JVMs without the trim command.
    """
    java = spark._jvm.java.lang
    new_array = spark.sparkContext._gateway.new_array
    # Py4J cannot access the MBean server's implementation class, so look up the method on its public interface.
    param_types = new_array(java.Class, 4)
    arguments = new_array(java.Object, 4)
    class_names = (
        "javax.management.ObjectName",
        "java.lang.String",
        "[Ljava.lang.Object;",
        "[Ljava.lang.String;",
    )
    param_types[:] = list(map(java.Class.forName, class_names))
    invoke_method = java.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", param_types
    )
    arguments[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            java.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
