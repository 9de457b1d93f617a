"""Entry point for ``python -m intentscope`` and spark-submit."""

from intentscope.cli import main

if __name__ == "__main__":
    main()
