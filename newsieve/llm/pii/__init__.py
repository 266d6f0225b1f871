"""Replacing personal data with keyed surrogates, in built-in expressions and joins only."""
