"""Frequent-itemset mining over interaction data, built on Spark DataFrames.

Raw review and interaction records become baskets (one per user or per
business), which the A-Priori, SON and FP-Growth miners turn into frequent
itemsets of every size. Around the miners sit the readers and writers for
the raw formats, support counting, comparison of mining runs, ordered
reports, data-quality jobs and Structured Streaming variants.

Subpackages:

- ``functions``: column expressions (itemset text forms, thresholds, chunks).
- ``sources``: readers, parsers and sinks for tables, CSV, JSON and text.
- ``operators``: DataFrame-to-DataFrame building blocks (baskets, counting,
  mining, comparison, ordering, cleaning, approximate counts).
- ``plans``: the end-to-end jobs, each a function of a session and a data folder.
- ``streaming``: incremental versions of the extraction and counting jobs.
"""

__version__ = "0.1.0"
