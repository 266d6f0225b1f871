"""Prepare text corpora for language-model training: filter, deduplicate, anonymise, tokenise, score and pack."""
