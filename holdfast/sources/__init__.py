"""Readers and writers: input tables, CSV exports, JSON requests, the model store and stored results."""
