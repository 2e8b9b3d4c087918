"""Rank sales leads with Spark to prioritise a call centre's calls."""

__version__ = "0.1.0"
