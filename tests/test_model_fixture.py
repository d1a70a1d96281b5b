"""Facts, cubes and reports over six orders, against values worked out by hand."""

import pytest

import fixtures
from parcelscope.plans import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return fixtures.write_tables(spark, None, str(tmp_path_factory.mktemp("six")))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_views_answer_sql(spark, folder):
    assert rows(jobs.register_views(spark, folder), "*") == [
        ("Unknown", 9.99, 9.99), ("books", 107.5, 100.0), ("furniture", 42.5, 30.0)]
