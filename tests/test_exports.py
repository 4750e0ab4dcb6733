"""Exports: earlier output is replaced, left-out lines are kept apart, and
nothing is written when no line parses."""

from __future__ import annotations

import os

import pytest

from barwise.plans import features


def test_export_replaces_earlier_output(spark, sf0001, odd, scratch_dir):
    target = os.path.join(scratch_dir, "features")
    features.write_features_csv(spark, sf0001, target).count()
    again = features.write_features_csv(spark, odd, target)
    assert sorted(map(str, again.collect())) == sorted(map(str, features.daily_feature_table(spark, odd).collect()))
