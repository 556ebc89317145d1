"""Every query that has a plain-SQL statement agrees with it, on a regular
test folder and on the copy with nulls, repeated rows and repeated keys."""

import inspect
import os

import pytest

from helpers import assert_matches_sql
from oncosieve.plans import copy_number, findings, jobs, mutation, releases, reports
from oncosieve.streaming import allele_counts, call_counts

MODULES = (mutation, copy_number, findings, reports, jobs, releases, call_counts, allele_counts)


def _pairs():
    found = []
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                fn = getattr(module, name[: -len("_SQL")].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    found.append(pytest.param(fn, value, id=fn.__name__))
    return found


PAIRS = _pairs()


def test_checks_were_found():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("query, sql", PAIRS)
def test_query_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query, sql", PAIRS)
def test_query_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), odd, sql)


def test_tsg_review_matches_sql_where_it_has_rows(spark, data_root):
    # The review list is empty at the smaller scales; sf0.1 holds filtered deletions to review.
    folder = os.path.join(data_root, "sf0.1")
    assert assert_matches_sql(copy_number.cna_tsg_review(spark, folder), folder, copy_number.CNA_TSG_REVIEW_SQL) > 0
