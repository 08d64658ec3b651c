"""A local session without a checkpoint folder gets one of its own."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

PROGRAM = """
from casequeue.session import local_session, new_work_dir, shared_dir
spark = local_session(cores=1)
assert not spark.conf.get("spark.checkpoint.dir", None)
assert shared_dir(spark) == shared_dir(spark)
spark.range(3).checkpoint().write.parquet(new_work_dir(spark, "test"))
"""


def test_local_session_without_checkpoint_folder(tmp_path):
    # An empty settings folder, so that no default names a checkpoint folder.
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    subprocess.run([sys.executable, "-c", PROGRAM], cwd=Path(__file__).parents[1], env=env, check=True, timeout=120)
