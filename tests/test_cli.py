"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

from layercake.__main__ import job_names


def test_lists_the_jobs():
    names = job_names()
    for name in ("medallion_refresh", "dim_character", "landing_refresh", "character_current_stream"):
        assert name in names
    assert "export_csv" not in names


def test_runs_a_job(tmp_path):
    env = dict(os.environ)
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = subprocess.run([sys.executable, "-m", "layercake", "gender_recode_audit", source, "--show", "50"],
                         capture_output=True, text=True, timeout=600, env=env,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert out.returncode == 0, out.stderr[-2000:]
    assert "recoded" in out.stdout
