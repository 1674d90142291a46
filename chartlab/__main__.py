"""Entry point for `python -m chartlab` and `spark-submit`."""

from chartlab.cli import main

main()
