"""lexigraph: mine an OntoLex-Lemon lexicon from knowledge-graph dumps with Spark.

Inputs are raw N-Triples dumps (labels, redirects, disambiguation pages, in-text
links); outputs are relational sense tables and N-Triples/Turtle lexicons.  Every
job is a composition of DataFrame joins, aggregates and windows.
"""

from .config import DEFAULT_CONFIG, LexConfig

__all__ = ["LexConfig", "DEFAULT_CONFIG"]
