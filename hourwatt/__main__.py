"""Entry point for ``python -m hourwatt`` and ``spark-submit``."""

from hourwatt.cli import main

raise SystemExit(main())
