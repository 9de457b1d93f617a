"""Analyses of datasets, logs and stored results that go beyond the two reports.

Labelled predictions (the ``labelled`` argument) are the output of `normalize_labels`, with at most
one row per run, model and example.
"""
