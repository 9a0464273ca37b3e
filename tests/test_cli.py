"""The command line runs a job against a tables folder."""

from __future__ import annotations

import os
import tempfile

from isotherm.__main__ import main
from tests.conftest import data_dir


def test_heat_report_command(spark, capsys):
    out = tempfile.mkdtemp(prefix="cli-") + "/heat"
    main(["heat-report", "--tables", data_dir("sf0.001"), "--out", out])
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert parts
    with open(os.path.join(out, sorted(parts)[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "day,city_id,hot_hours,avg_temp"
    assert "hot_hours" in capsys.readouterr().out
