"""Every job that has a reference SQL statement beside it returns the same
rows as that statement run by DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import ludex.jobs
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_root


def _pairs():
    out = []
    for info in pkgutil.iter_modules(ludex.jobs.__path__):
        mod = importlib.import_module(f"ludex.jobs.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=fn.__name__))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", PAIRS)
def test_job_matches_reference_sql(spark, job, statement, folder):
    root = os.path.join(data_root(), folder)
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), statement)
    assert not diff(got, want), diff(got, want)


def test_every_pair_found():
    assert len(PAIRS) >= 40
