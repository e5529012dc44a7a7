"""Every job that has reference SQL beside it returns the same rows as that SQL (DuckDB)."""

import importlib

import pytest

from tests.compare import assert_same

MODULES = ("cleaning", "customers", "profiling", "segments", "forecasts", "decisions", "reports", "models", "streams")


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"patronage.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    out.append(pytest.param(m, job, attr, id=job))
    return out


@pytest.mark.parametrize("module,job,attr", _cases())
def test_job_matches_reference_sql(spark, data_root, module, job, attr):
    mod = importlib.import_module(f"patronage.plans.{module}")
    for sf in ("sf0.001", "odd"):
        tables = f"{data_root}/{sf}"
        assert_same(getattr(mod, job)(spark, tables), getattr(mod, attr), tables)
