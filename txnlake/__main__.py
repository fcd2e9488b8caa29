"""CLI entry point for ``python -m txnlake`` and ``spark-submit``."""

from txnlake.cli.main import main

if __name__ == "__main__":
    main()
