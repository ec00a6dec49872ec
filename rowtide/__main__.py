"""CLI entry point for `python -m rowtide` and `spark-submit rowtide/__main__.py`."""

from rowtide.cli import main

if __name__ == "__main__":
    main()
