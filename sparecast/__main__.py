"""Entry point for `python -m sparecast` and `spark-submit`."""

from sparecast.cli import main

if __name__ == "__main__":
    main()
