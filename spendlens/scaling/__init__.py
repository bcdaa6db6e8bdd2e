"""Joins, rankings and graph algorithms that handle data skew."""
