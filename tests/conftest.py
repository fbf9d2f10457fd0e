import os
import uuid
from pathlib import Path

import pytest
from pyspark import cloudpickle

from newsmill.session import build_session, default_options
from newsmill.sources.tables import SCHEMAS
from newsmill.workspace import get_shared_dir
from tests import fakes, odd_crawl
from tests.brute_force.crawl import CrawlReference
from tests.builders import build_arrow_table, write_parquet_table
from tests.fakes import CallLog, SpyScorer


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    cloudpickle.register_pickle_by_value(fakes)
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared folder")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema (or crawl table name) and rows."""
    return lambda schema, rows: spark.createDataFrame(build_arrow_table(schema, rows))


@pytest.fixture(scope="session")
def evaluate(frame):
    """Return a function that applies a column expression to a list of values."""

    def apply_expression(expression, values, kind="string"):
        df = frame(f"value {kind}", [(value,) for value in values])
        return [row[0] for row in df.select(expression("value")).collect()]

    return apply_expression


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def crawl(request, spark, data_root, tmp_path_factory):
    """Return a directory of crawl tables with reference results computed in pure Python."""
    if request.param == "sample":
        return CrawlReference(data_root / "sf0.01")
    tables_dir = tmp_path_factory.mktemp(request.param)
    tables = (
        odd_crawl.build_tables()
        if request.param == "odd"
        else dict.fromkeys(SCHEMAS, [])
    )
    for name, rows in tables.items():
        write_parquet_table(tables_dir / f"{name}.parquet", name, rows)
    return CrawlReference(tables_dir)


@pytest.fixture
def share_remotely(spark, tmp_path):
    """Puts the shared folder in ``tmp_path``, by an address that only Spark can resolve.

    The scheme is ``viewfs``, or the made-up ``vault`` for a store of which Arrow knows nothing.
    """
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    mount_table = f"t{uuid.uuid4().hex}"
    hadoop_conf.set(
        "fs.vault.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./scratch", tmp_path.as_uri()
    )
    hadoop_conf.set(
        "fs.viewfs.overload.scheme.target.file.impl",
        "org.apache.hadoop.fs.LocalFileSystem",
    )
    conf_key = "spark.checkpoint.dir"
    original_dir = spark.conf.get(conf_key)
    with default_options(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        yield lambda scheme: spark.conf.set(
            conf_key, f"{scheme}://{mount_table}/scratch/not yet/made"
        )
        spark.conf.set(conf_key, original_dir)
    get_shared_dir(spark)


@pytest.fixture
def spy(tmp_path):
    return SpyScorer(CallLog(tmp_path / "scorer-calls"))
