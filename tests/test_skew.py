"""A key holding a third of all rows never lands whole in one task.

Each case runs in its own process (the event log must be on from session start)
and reads the per-task shuffle metrics back from the event log.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))


@pytest.mark.parametrize("operator", ["status_history", "current_rows"])
def test_hot_key_is_spread(tmp_path, operator):
    env = dict(os.environ)
    env["PYTHONPATH"] = os.path.dirname(HERE) + os.pathsep + env.get("PYTHONPATH", "")
    out = subprocess.run([sys.executable, os.path.join(HERE, "skew_probe.py"), str(tmp_path), operator],
                         capture_output=True, text=True, timeout=900, env=env)
    assert out.returncode == 0, out.stderr[-3000:]
    result = json.loads(out.stdout.strip().splitlines()[-1])
    assert result["max_task_shuffle_records"] < result["rows"] / 10
