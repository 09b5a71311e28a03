"""Restartable jobs that persist their results.

Each job stores its tables in ``work_dir``. A rerun with the same directory does only the remaining
work; without ``work_dir``, the job starts over in a scratch directory. No job overwrites or deletes
the output of an earlier run.
"""
