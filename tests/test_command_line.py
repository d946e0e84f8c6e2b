"""The command-line runner runs a job with parameters and writes its result."""

from __future__ import annotations

import json
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runner_writes_a_job_result(sf0001, tmp_path):
    out = str(tmp_path / "top")
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    subprocess.run([sys.executable, "-m", "tessera", "applications.top_channels", sf0001, "--param", "k=3",
                    "--out", out, "--format", "json", "--master", "local[2]"],
                   check=True, env=env, cwd=str(tmp_path), capture_output=True, timeout=600)
    rows = [json.loads(line) for name in sorted(os.listdir(out)) if name.startswith("part-")
            for line in open(os.path.join(out, name))]
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
