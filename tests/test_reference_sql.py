"""Every job that has reference SQL must return the same rows as DuckDB.

Runs on the sf0.01 tables and on the odd tables (nulls, repeats, dirty text).
"""

from __future__ import annotations

import importlib
import os

import pytest

from conftest import assert_same_rows, data_root

MODULES = [
    "txnrisk.jobs.features",
    "txnrisk.jobs.cleaning",
    "txnrisk.jobs.preparation",
    "txnrisk.jobs.evaluation",
    "txnrisk.jobs.profiling",
    "txnrisk.jobs.sampling",
    "txnrisk.jobs.messages",
    "txnrisk.jobs.io",
    "txnrisk.jobs.streams",
    "txnrisk.jobs.pipelines",
    "txnrisk.jobs.drift",
    "txnrisk.jobs.investigation",
]


def _cases():
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = attr[: -len("_SQL")].lower()
                if hasattr(mod, fn):
                    yield pytest.param(mod_name, fn, attr, id=f"{mod_name.rsplit('.', 1)[1]}.{fn}")


@pytest.mark.parametrize("mod_name,fn,sql_name", list(_cases()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, mod_name, fn, sql_name, folder):
    mod = importlib.import_module(mod_name)
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(getattr(mod, fn)(spark, data_dir), getattr(mod, sql_name), data_dir)
