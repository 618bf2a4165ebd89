"""Detect personal data (PII) using weak supervision, without hand-labeled spans.

`spans` generates candidates, `labelers` votes on them, `model` estimates each labeler's reliability from the
votes and trains a span classifier, and `tagging` runs the pipeline over a corpus.
"""
