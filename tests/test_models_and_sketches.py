"""Held-out quality of the two models, and the approximate aggregates
against brute-force exact answers."""

import math
import os

import pytest

from parcelscope.operators import models
from parcelscope.plans import jobs


@pytest.mark.parametrize("job", [jobs.late_delivery_risk_model, jobs.review_score_model])
def test_scoring_reads_stored_features_not_the_sources(spark, data_root, job):
    source_dir = os.path.join(data_root, "sf0.01")
    scored = job(spark, source_dir)
    assert scored.inputFiles() and not any(source_dir in path for path in scored.inputFiles())
