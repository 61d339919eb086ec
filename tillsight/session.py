"""Spark session setup for the CLI. Library functions work with any session."""

import socket
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat many small plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Over loopback TCP, every Python task waits for delayed ACKs, which triples the runtime of a small job.
# Unix sockets are enabled only in local mode, as cluster temp paths can exceed the socket path length limit.
_LOCAL_MODE_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(hasattr(socket, "AF_UNIX")).lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    local_settings = (
        _LOCAL_MODE_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("tillsight").config(
        map={**_DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
