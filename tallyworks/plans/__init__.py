"""The reports, by subject.

Every report is a function of a session and the input ``tables`` (see ``sources.tables``), with its
parameters as keywords, and returns a DataFrame. Unless a report says otherwise, text is compared
exactly, null keys form a group of their own, and repeated rows count each time.

The ``..._SQL`` constant below a report states its result, for the default parameters, in DuckDB's
SQL. The tests hold the two to each other.
"""
