"""Entry point for `python -m shiftledger` and `spark-submit`."""

from shiftledger.cli import main

raise SystemExit(main())
