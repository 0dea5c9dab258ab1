"""CLI entry point. Run `python -m topictide` or pass this file to `spark-submit`."""

from topictide.cli import main

if __name__ == "__main__":
    main()
