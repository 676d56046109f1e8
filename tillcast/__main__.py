"""Entry point for ``python -m tillcast``."""

from tillcast.cli import main

main()
