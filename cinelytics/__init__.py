"""Ratings analytics and collaborative filtering as Spark DataFrame jobs.

The package reads a ratings log and a film catalogue, profiles the ratings,
ranks films overall and by genre with a weighted score, finds what else a
film's audience rated, and trains, evaluates and applies truncated-SVD,
dot-product and neural embedding models.

Layout:

* ``functions``  column expressions shared by the operators
* ``sources``    table readers, CSV upload parsing and the model store
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      whole jobs that read tables from a folder and run operators
* ``streaming``  Structured Streaming versions of the ingest and the aggregates
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
