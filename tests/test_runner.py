"""The command line keeps the settings that a job is submitted with."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SHOW = """
import sys
from storelens.__main__ import main
main(sys.argv[1:])
from pyspark.sql import SparkSession
spark = SparkSession.getActiveSession()
print("GOT", spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions"))
"""


def test_submitted_master_and_partitions_are_kept(data_dir, tmp_path):
    settings = "--master local[2] --conf spark.sql.shuffle.partitions=77 --conf spark.ui.enabled=false pyspark-shell"
    done = subprocess.run(
        [sys.executable, "-c", SHOW, "run", "publish_tables", os.path.join(data_dir, "sf0.001"), "--target", str(tmp_path / "shop")],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": settings, "PYTHONPATH": ROOT},
        capture_output=True, text=True, timeout=120,
    )
    assert "GOT local[2] 77" in done.stdout, done.stderr[-2000:]
    assert "website_sessions" in os.listdir(tmp_path / "shop")
