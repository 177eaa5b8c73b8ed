"""Keeping model tables current while exports arrive: streams and batch merges."""
