"""A Structured Streaming source that polls a mirror's manifests for updates.

An offset maps each month to its manifest version, fetched with one lightweight request per month.
A micro-batch has one task per manifest that changed since the previous offset. New lines can appear
anywhere in a manifest, so the task emits every line and the consuming job must deduplicate them.
"""

import base64
import os
import pickle
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from urllib.error import HTTPError

from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from newsmill.sources.manifests import (
    MANIFEST_PATH,
    Month,
    download_manifest,
    manifest_mirror,
)
from newsmill.sources.mirrors import Mirror
from newsmill.sources.tables import SCHEMAS
from newsmill.workspace import ship_package


def stream_manifests(
    spark: SparkSession,
    mirror: str | Mirror,
    months: Iterable[Month],
    include_later: bool = False,
) -> DataFrame:
    """Stream ``warc_path, crawl_year, crawl_month`` rows, re-emitting a manifest when it changes.

    A manifest that does not exist yet is polled until it appears. Any other failure to fetch it
    terminates the stream, which can then be restarted.

    Args:
        include_later: Also poll each month after the last one in ``months``, once it begins.
    """
    _register_source(spark)
    reader = _ManifestReader(
        manifest_mirror(spark, mirror), set(map(tuple, months)), include_later
    )
    # Serialize the reader, because options must be strings and a mirror can be any object.
    serialized_reader = base64.b64encode(cloudpickle.dumps(reader)).decode()
    return spark.readStream.load(
        format=_ManifestSource.name(), reader=serialized_reader
    )


def _register_source(spark: SparkSession) -> None:
    """Register the data source with the code shipped to the executors on its ``PYTHONPATH``.

    Spark fetches offsets in a separate driver-side process, which cannot otherwise import that code.
    """
    ship_package(spark)
    sc = spark.sparkContext
    root = SparkFiles.getRootDirectory()
    original_env = sc.environment
    shipped_paths = [path for path in sys.path if str(path).startswith(root)]
    python_path = os.pathsep.join(
        filter(None, [*shipped_paths, original_env.get("PYTHONPATH")])
    )
    sc.environment = original_env | {"PYTHONPATH": python_path}
    try:
        spark.dataSource.register(_ManifestSource)
    finally:
        sc.environment = original_env


class _ManifestSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "newsmill_manifests"

    def schema(self) -> str:
        return SCHEMAS["manifest_lines"]

    def streamReader(self, schema) -> DataSourceStreamReader:
        return pickle.loads(base64.b64decode(self.options["reader"]))


@dataclass
class _ManifestReader(DataSourceStreamReader):
    mirror: Mirror
    months: set[Month]
    onwards: bool

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        versions = {
            "{}/{}".format(*month): self._version(month) for month in self.followed()
        }
        return {month: version for month, version in versions.items() if version}

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[InputPartition]:
        changed_months = [
            month for month, version in end.items() if start.get(month) != version
        ]
        return [InputPartition(month) for month in changed_months or [None]]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value:
            yield from download_manifest(
                self.mirror, *map(int, partition.value.split("/"))
            )

    def followed(self) -> list[Month]:
        """Return the months to poll as of today, in chronological order."""
        months = sorted(self.months)
        today = datetime.now(UTC)
        while self.onwards and months and months[-1] < (today.year, today.month):
            year, month = months[-1]
            months.append((year + month // 12, month % 12 + 1))
        return months

    def _version(self, month: Month) -> str | None:
        try:
            metadata = self.mirror.offer(MANIFEST_PATH % month)
        except FileNotFoundError:
            return None
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                return None
            raise
        # If the mirror returns no metadata, assume that the manifest changes every minute.
        return " ".join(filter(None, metadata)) or datetime.now(UTC).isoformat(
            timespec="minutes"
        )
