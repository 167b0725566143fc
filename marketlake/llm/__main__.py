"""Entry point for running corpus jobs with `python -m marketlake.llm` or `spark-submit`."""

from marketlake.llm.cli import main

if __name__ == "__main__":
    main()
