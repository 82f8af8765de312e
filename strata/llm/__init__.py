"""Operators that prepare text for training language models: filtering, dedup, scoring, formatting, mixing."""
