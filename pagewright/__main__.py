"""CLI entry point: ``python -m pagewright`` or ``spark-submit pagewright/__main__.py``."""

from pagewright.cli import main

if __name__ == "__main__":
    main()
