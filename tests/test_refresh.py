"""A refresh stores a whole new version, keeps the former one and counts the differences."""

from __future__ import annotations

import pytest

from ladle.plans import refresh


OLD = [(1, 10, "2010-01-01", 5, "good"), (1, 10, "2010-01-01", 5, "good"), (2, 11, "2010-02-01", 1, "early")], \
      [(10, "soup", 30, "2009-01-01", 3, "['leek']")]
# One double submit is gone, recipe 10 takes longer, and recipe 11 has arrived.
NEW = [(1, 10, "2010-01-01", 5, "good"), (2, 11, "2010-02-01", 1, "early")], \
      [(10, "soup", 35, "2009-01-01", 3, "['leek']"), (11, None, 5, "2010-01-01", 1, "['egg']")]


def test_rows_compare_as_often_as_they_occur(spark):
    def table(rows):
        return spark.createDataFrame(rows, "k int, t string, x double")
    former = table([(1, None, 1.0), (2, "a", 2.0), (3, "b", None), (4, "", 0.0)])
    later = table([(1, None, 1.0 + 1e-12), (2, "a", 2.1), (3, "b", None), (4, None, 0.0), (5, "c", 5.0)])
    assert refresh.compare_rows(former, later) == (4, 5, 3, 2)
    repeated = spark.createDataFrame([("x",)] * 5 + [(None,)] * 2, "t string")
    assert refresh.compare_rows(repeated, repeated.limit(3)) == (7, 3, 0, 4)
