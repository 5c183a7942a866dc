"""Entry point for ``python -m tallygrid`` and for ``spark-submit``."""

from tallygrid.cli import main

main()
