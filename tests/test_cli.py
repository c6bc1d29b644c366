"""The command line exits 0 after a full run and 1 when the extract fails."""

from __future__ import annotations

import os
import subprocess
import sys

from wardflow import schemas
from wardflow.operators.extract import patient_billing_extract
from wardflow.sources.tables import read_table

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(args, cwd):
    env = {**os.environ, "PYTHONPATH": REPO + os.pathsep + os.environ.get("PYTHONPATH", "")}
    return subprocess.run([sys.executable, "-m", "wardflow", "--master", "local[2]", *args],
                          cwd=cwd, env=env, capture_output=True, text=True, timeout=600)


def test_full_run_succeeds(sf_small, tmp_path):
    done = _run(["--tables", sf_small, "--output", str(tmp_path / "raw-data"), "--skip-demos"],
                str(tmp_path))
    assert done.returncode == 0, done.stderr[-2000:]
    assert "success" in done.stdout and "database" in done.stdout
    assert any(name.endswith(".csv") for name in os.listdir(tmp_path / "raw-data"))


def test_missing_tables_fail_with_status_1(tmp_path):
    done = _run(["--tables", str(tmp_path / "missing"), "--output", str(tmp_path / "out")],
                str(tmp_path))
    assert done.returncode == 1
    assert "extract failed" in done.stderr


LOAD_AND_RUN = """
import sys
from wardflow.__main__ import main
from wardflow.session import build_session
from wardflow.sources.jdbc import write_table
from wardflow.sources.tables import read_table

tables, output = sys.argv[1:]
spark = build_session(master="local[2]")
driver = "org.apache.derby.jdbc.EmbeddedDriver"
url = "jdbc:derby:memory:hospital;create=true"
for name in ("patients", "billing"):
    write_table(read_table(spark, tables, name), url, name, {"driver": driver})
sys.exit(main(["--database", url, "--property", "driver=" + driver, "--output", output]))
"""


def test_fallback_goes_to_its_own_folder(tmp_path):
    done = _run(["--tables", str(tmp_path / "missing"), "--skip-demos", "--output", str(tmp_path / "out"),
                 "--synthetic-fallback", str(tmp_path / "synthetic")], str(tmp_path))
    assert done.returncode == 0, done.stderr[-2000:]
    assert "synthetic" in done.stdout and not (tmp_path / "out").exists()
    assert any(name.endswith(".csv") for name in os.listdir(tmp_path / "synthetic"))
