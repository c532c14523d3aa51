"""Test helpers, data generators and pure-Python reference implementations of the jobs."""
