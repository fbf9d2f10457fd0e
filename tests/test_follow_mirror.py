"""Tests for streaming from a mirror with growing manifests, across restarts at any point."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from newsmill.streaming import mirror
from tests.builders import archive_path, document, write_manifest
from tests.comparing import rows

MONTHS = [(2025, 3), (2025, 4)]
SAME_NAME_ARCHIVE_PATH = f"elsewhere/{archive_path(2)}"

PRINT_MANIFEST_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from newsmill.session import build_session
from newsmill.sources.manifest_stream import stream_manifests

spark = build_session({"spark.master": "local[1]", "spark.checkpoint.dir": "shared"})
environment = dict(spark.sparkContext.environment)
lines = stream_manifests(spark, "mirror", [(2025, 3)])
assert spark.sparkContext.environment == environment
query = lines.writeStream.start(format="memory", queryName="lines", checkpointLocation="progress")
query.processAllAvailable()
query.stop()
print([tuple(row) for row in spark.table("lines").collect()])
"""


def test_stream_manifests_works_without_package_installed(tmp_path):
    write_manifest(tmp_path / "mirror", ["a", "b"])
    command = [
        sys.executable,
        "-c",
        PRINT_MANIFEST_SCRIPT,
        Path(__file__).parent.parent,
    ]
    env = os.environ | {"PYTHONPATH": ""}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=300
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
    assert b"[('a', 2025, 3), ('b', 2025, 3)]" in result.stdout.splitlines()
