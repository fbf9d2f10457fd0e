"""The shared folder in which jobs keep intermediate results.

Everything lives under ``spark.checkpoint.dir``, so a result outlasts the executor that made it.
"""

import posixpath
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from newsmill import storage
from newsmill.session import get_hadoop_option

_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    The setting itself declares the folder shared, so a bare path is taken as Spark takes it, also
    on a cluster. Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        configured_uri = storage.as_uri(
            configured_dir, get_hadoop_option(spark, "fs.defaultFS")
        )
        root = storage.resolve_mounts(spark, configured_uri)
        if not (current_dir and storage.as_uri(current_dir).startswith(f"{root}/")):
            sc.setCheckpointDir(root)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsmill-"))
    return storage.as_uri(sc.getCheckpointDir())


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path in the shared folder."""
    return storage.make_unique_path(get_shared_dir(spark), prefix)


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit."""
    ship_package(spark)
    parent_dir = get_shared_dir(spark)
    with storage.private_folder(parent_dir, "job") as job_dir:
        spark.sparkContext.setCheckpointDir(job_dir)
        try:
            yield
        finally:
            # Spark appends a subdirectory to the given path, so go up one level to keep the same depth.
            spark.sparkContext.setCheckpointDir(posixpath.dirname(parent_dir))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame once as a reliable checkpoint, preserving its partitioning."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def save_intermediate(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that reads of wide rows can prune columns."""
    spark = df.sparkSession
    path = new_shared_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once, so it need not be installed there.

    The zip is served from Spark's own directory on the driver, which exists for the lifetime of the
    application. The shared directory is unsuitable because Arrow may not support its filesystem.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    staging_dir = Path(
        tempfile.mkdtemp(
            prefix=f"{package_dir.name}-", dir=SparkFiles.getRootDirectory()
        )
    )
    zip_path = staging_dir / f"{staging_dir.name}.zip"
    with zipfile.ZipFile(zip_path, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(zip_path.as_uri())
    _shipped_app_ids.add(sc.applicationId)


def ship_file(spark: SparkSession, uri: str) -> str:
    """Distribute a file to all executors and return its ``SparkFiles`` name.

    The file can be on any filesystem that Spark supports. Spark serves a copy from the driver's
    disk, so executors added later can start even if the original has been deleted.
    """
    staging_dir = Path(
        tempfile.mkdtemp(prefix="newsmill-", dir=SparkFiles.getRootDirectory())
    )
    local_path = staging_dir / f"{staging_dir.name}.data"
    storage.copy_to_driver(spark, uri, str(local_path))
    spark.sparkContext.addFile(local_path.as_uri())
    return local_path.name
