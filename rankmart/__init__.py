"""rankmart: a Spark-native analytics engine for weekly best-seller charts.

The library loads landed chart responses (nested JSON, in batch or as a
stream) into three linked raw tables, models them as a star schema of
authors, publishers, books, lists and dates, and reports on it: which lists
carry the fewest distinct books, which title stays longest in the top three,
how publishers rank each quarter, and which review team needed a title first.

Every step is a DataFrame or Spark SQL plan; see ``README.md``.
"""

__version__ = "0.1.0"
