import itertools
import os
import tempfile

import pytest

from foldsafe.plans import  survey


def test_alignment_problems_fail_the_caller(spark):
    """Made-up problem row."""
    problems = spark.createDataFrame([("in_both", 7)], "problem string, id long")
    survey.assert_aligned(problems.filter("id = 8"))
    with pytest.raises(ValueError, match="in_both"):
        survey.assert_aligned(problems)
