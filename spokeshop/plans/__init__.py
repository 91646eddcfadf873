"""Runnable shop jobs: each reads the tables from a folder and returns its result DataFrame."""
