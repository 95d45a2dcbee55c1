"""quire: a positional text index and ranked search engine built on Spark DataFrames.

Every step -- reading a corpus, tokenizing, building positional postings, weighting
terms with TF-IDF, matching phrase / AND / AND NOT queries and ranking matches by
cosine similarity -- is a DataFrame transformation made of Spark built-ins, so the
same code runs on a laptop or a cluster.
"""

from quire.plans.engine import SearchIndex

__all__ = ["SearchIndex"]
