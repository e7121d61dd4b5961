"""Command-line entry point for ``python -m calltide`` and ``spark-submit``."""

from calltide.cli import main

if __name__ == "__main__":
    main()
