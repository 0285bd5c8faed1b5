"""Tests of the training-data jobs."""
