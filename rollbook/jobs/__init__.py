"""Batch jobs that persist their results.

Each job commits all of its output atomically as one version of a `Store`. A failed or interrupted
job publishes nothing and is safe to rerun.
"""
