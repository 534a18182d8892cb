"""Whole jobs: the due list and its variants, the daily run and reports."""
