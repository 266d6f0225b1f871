"""Spark SQL functions for text analysis, term weighting and title distance, and scripts that use them."""

from newsieve.sql.functions import register_functions
from newsieve.sql.scripts import packaged_script, run_script

__all__ = ["packaged_script", "register_functions", "run_script"]
