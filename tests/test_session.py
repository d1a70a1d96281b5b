"""Submitted settings stand when the runner builds its session."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_submitted_settings_stand():
    code = ("from parcelscope.session import build_session; s = build_session(); "
            "print(s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'), s.conf.get('spark.sql.session.timeZone'))")
    submitted = "--master local[2] --conf spark.sql.shuffle.partitions=400 --conf spark.ui.enabled=false pyspark-shell"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submitted, "PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert out.stdout.split()[-3:] == ["local[2]", "400", "UTC"], out.stderr[-500:]
