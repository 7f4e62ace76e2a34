"""nextbasket: implicit-feedback recommendation jobs on Spark.

The library turns a purchase feed (who bought what, when, for how much) into
train/test splits, user x item features, Naive Bayes, logistic, matrix
factorization and item-embedding recommenders, ranked recommendations, visit
predictions and their evaluation, all as DataFrame and MLlib jobs.

Layout:

- ``sources``: readers and writers (receipt feed, CSV exports, partitioned
  stores, model tables, run folders).
- ``functions``: column expressions shared by the operators (seeded hashes,
  ranking keys, vector arithmetic, safe ratios).
- ``operators``: DataFrame -> DataFrame building blocks (encoding, splits,
  features, models, ranking, evaluation).
- ``plans``: whole jobs that read tables from a folder and run the operators.
- ``streaming``: Structured Streaming versions of the ingest and state jobs.
"""

from nextbasket.session import build_session

__all__ = ["build_session"]
