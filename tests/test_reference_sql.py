"""Every job with reference SQL returns exactly the rows that SQL returns."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tidelist.plans import queries
from tidelist.plans.reference_sql import ORACLE_SQL

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = getattr(queries, name)(spark, path)
    assert_same_rows(df, con, ORACLE_SQL[name])
