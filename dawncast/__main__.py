"""Entry point for ``python -m dawncast`` and ``spark-submit``."""

from dawncast.cli import main

main()
