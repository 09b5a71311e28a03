"""Generic DataFrame transformations that are independent of any specific table.

Each takes its main DataFrame first, so it can be used with ``DataFrame.transform``. All are designed
for skewed data, where one key may hold a third of the rows: they aggregate before shuffling or
split large groups. Column names that start with an underscore are reserved for internal use.
"""
