"""geotally: word and tag frequency analytics on Spark.

Counts and ranks words in large text corpora, parses and validates
tab-separated geotagged photo records, assigns points to countries with a
bounding-box join, and computes tag counts and top-K tags per country, as
batch jobs, streaming jobs, or DataFrame operators to compose.
"""

__version__ = "0.1.0"
