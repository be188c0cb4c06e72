"""CLI entry point for ``python -m tidewatt`` and spark-submit."""

from tidewatt.cli import main

if __name__ == "__main__":
    main()
