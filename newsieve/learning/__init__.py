"""Models trained on the corpus and on relevance labels, implemented as joins and aggregations over term vectors."""
