"""The command line lists and runs jobs."""

from __future__ import annotations

import contextlib
import io

from rxloom.__main__ import jobs, main


def test_list_names_every_plan_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["list"]) == 0
    names = out.getvalue().split()
    assert "therapy_stints" in names and "restatement_view" in names and "inventory_report" in names
    assert set(names) == set(jobs())
