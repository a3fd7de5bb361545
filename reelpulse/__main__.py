"""Run with `python -m reelpulse`, or pass this file to `spark-submit`."""

from reelpulse.cli import main

if __name__ == "__main__":
    main()
