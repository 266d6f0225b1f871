"""Brute-force reference implementations in plain Python. They are unoptimized and share no code with the library."""
