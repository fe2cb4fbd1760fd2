"""Entry point for ``python -m kerbwatch``."""

from kerbwatch.cli import main

raise SystemExit(main())
