"""Whole queries over a data set folder, each with reference SQL beside it."""
