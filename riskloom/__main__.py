"""CLI entry point. Run `python -m riskloom`, or pass this file to `spark-submit`."""

from riskloom.cli import main

if __name__ == "__main__":
    main()
