"""CLI entry point for `python -m holdfast` and `spark-submit holdfast/__main__.py`."""

from holdfast.cli import main

raise SystemExit(main())
