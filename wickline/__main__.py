"""CLI entry point. Run ``python -m wickline --help``, or pass this file to spark-submit."""

from wickline.cli import main

if __name__ == "__main__":
    main()
