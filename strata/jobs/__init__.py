"""Runnable jobs: each takes a session and the folder holding the raw tables and returns a DataFrame.

Next to each job, a ``*_SQL`` constant (where one exists) states the same result
in plain SQL over the raw tables, for tests with an independent engine.
"""
