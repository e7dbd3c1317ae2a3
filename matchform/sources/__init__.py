"""Readers and writers of the match store, the ratings and the downloads."""
