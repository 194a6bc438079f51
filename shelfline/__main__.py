"""CLI entry point. Run `python -m shelfline` or pass this file to spark-submit."""

from shelfline.cli import main

if __name__ == "__main__":
    main()
