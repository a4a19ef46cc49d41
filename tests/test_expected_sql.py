"""Every job with expected-result SQL returns exactly what its SQL states, on the
smallest data set and on the copy with nulls, repeated rows and repeated keys.
"""

import pytest

from channelscope.plans import catalogue
from channelscope.plans.expected_sql import expected_sql
from tests.compare import compare

SQL = expected_sql()
DATA_SETS = ["sf0.001", "odd"]


def test_every_sql_names_a_job():
    assert SQL, "no expected-result SQL shipped"
    for name in SQL:
        assert callable(getattr(catalogue, name, None)), name


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, data_dir, name, data_set):
    folder = f"{data_dir}/{data_set}"
    problems = compare(getattr(catalogue, name)(spark, folder), SQL[name], folder)
    assert not problems, problems
