"""Entry point for ``python -m panelcast``."""

from panelcast.cli import main

main()
