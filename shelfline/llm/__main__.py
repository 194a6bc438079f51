"""Entry point for the corpus CLI. Run `python -m shelfline.llm` or pass this file to spark-submit."""

from shelfline.llm.cli import main

if __name__ == "__main__":
    main()
