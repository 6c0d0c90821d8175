"""Entry point for `python -m curbflow` and for spark-submit."""

from curbflow.cli import main

if __name__ == "__main__":
    main()
