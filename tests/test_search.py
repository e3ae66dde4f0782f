"""Blocked exact top-k search against the join-based exact search, on the odd tables."""

import os
import random

import pytest
from marquee.plans import themes


def test_title_search_moves_no_candidates(spark, data_dir):
    """A title is compared where its letters meet a request's, without a further join by its id."""
    found = themes.search_titles(spark, os.path.join(data_dir, "odd"))
    assert "Join Inner, (title_id" not in found._jdf.queryExecution().optimizedPlan().toString()
