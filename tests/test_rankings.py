"""Report views against reference SQL, and the combined report refresh."""

import pytest


def test_arrow_steps_run_where_workers_cannot_import_the_package(tmp_path):
    """A fresh session started outside the repository, without the package on
    the workers' path, still runs the trend test's Arrow step."""
    import os
    import subprocess
    import sys

    from tests.conftest import data_root

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "from climate_spark.plans import rankings\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.shuffle.partitions', '2').config('spark.checkpoint.dir', %r).getOrCreate()\n"
        "print('rows', len(rankings.trend_significance(s, %r).collect()))\n"
    ) % (repo, str(tmp_path / "ck"), f"{data_root()}/sf0.001")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split("rows")[-1]) > 0
