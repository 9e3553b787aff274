"""Every job with a SQL statement of its result equals that statement run in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same

MODULES = ["patients", "history", "calendar", "inventory", "sales", "layout", "analytics", "feeds", "matches"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"rxloom.plans.{m}")
        for name in dir(mod):
            job = getattr(mod, name.lower()[:-4], None) if name.endswith("_SQL") else None
            if callable(job) and job.__module__ == mod.__name__:
                out.append((m, name.lower()[:-4]))
    return sorted(out)


CASES = _cases()


def test_every_module_has_sql_cases():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_job_matches_sql(spark, request, folder, module, job):
    base = request.getfixturevalue(folder)
    mod = importlib.import_module(f"rxloom.plans.{module}")
    assert_same(getattr(mod, job)(spark, base), getattr(mod, job.upper() + "_SQL"), base)
