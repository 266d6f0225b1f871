"""Ranked, non-redundant search over news archives on Apache Spark."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

from newsieve.functions.text import Analyzer
from newsieve.jobs.index import StoredIndex, search_index
from newsieve.jobs.resumable import ResumableSearch
from newsieve.jobs.search import run_search
from newsieve.jobs.trigram_index import TrigramIndex
from newsieve.operators.corpus import Corpus
from newsieve.operators.profiles import OBSERVED, STANDARD
from newsieve.operators.queries import analyze_queries
from newsieve.operators.search import Search
from newsieve.scale.scratch import scratch_scope
from newsieve.session import build_session
from newsieve.sources.store import TableStore
from newsieve.sources.tables import Archive

# Pickle UDF code by value so that the library need not be installed on the executors.
register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "OBSERVED",
    "STANDARD",
    "Analyzer",
    "Archive",
    "Corpus",
    "ResumableSearch",
    "Search",
    "StoredIndex",
    "TableStore",
    "TrigramIndex",
    "analyze_queries",
    "build_session",
    "run_search",
    "scratch_scope",
    "search_index",
]
