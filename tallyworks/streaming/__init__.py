"""Structured Streaming jobs.

Each stream builder takes any streaming DataFrame and a target table and returns a writer, on which
the caller sets a checkpoint location and a trigger. The jobs run those writers against an input
table until all available data is processed or, with ``live``, until they are stopped. A ``<job>.sql``
file defines each job's expected final result in plain DuckDB SQL for the tests.
"""
