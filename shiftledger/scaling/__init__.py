"""Utilities that keep jobs parallel under data skew, when one key holds a large share of the rows."""
