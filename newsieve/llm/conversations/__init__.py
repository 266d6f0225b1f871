"""Build a prefix trie from a table of conversations and compute totals for every subtree."""
