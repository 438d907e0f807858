"""Temporary table stores and databases for the entry points that run a job."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from playledger.session import is_single_process
from playledger.sources.jdbc import Database
from playledger.sources.scratch import allocate_temp_folder
from playledger.sources.store import TableStore

JDBC_URL_SETTING = "spark.playledger.jdbc.url"


def create_empty_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, allocate_temp_folder(spark))


def create_store_from_tables(
    spark: SparkSession, folder: str, table_names: Collection[str]
) -> TableStore:
    """Create a store initialized with tables from ``folder``, leaving the source unmodified."""
    store = create_empty_store(spark)
    store.adopt(folder, table_names)
    return store


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.playledger.jdbc.url``.

    If no URL is set and tasks run in the driver process, create an embedded Derby database for
    the duration of the context. It is not visible to other processes and opens no port.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url:
        yield Database(url)
        return
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    with tempfile.TemporaryDirectory(prefix="playledger-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/warehouse"
        try:
            yield Database(f"{url};create=true")
        finally:
            # Derby raises an exception even when the shutdown succeeds.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")
