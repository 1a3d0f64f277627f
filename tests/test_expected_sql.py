"""Every job with expected SQL returns what the SQL states, on the small tables and odd rows."""

import glob
import os

import pytest

from aurum import jobs
from oracle import ROOT, assert_same, expected_sql

# Every job with a expected SQL file next to its operator.
CHECKED = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(ROOT, "aurum", "**", "*.sql"),
                                                               recursive=True))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", CHECKED)
def test_matches_expected_sql(spark, tables_dir, name):
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, expected_sql(name))
