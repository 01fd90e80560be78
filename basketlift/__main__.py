"""Entry point for `python -m basketlift`; can also be passed to `spark-submit`."""

from basketlift.cli import main

if __name__ == "__main__":
    main()
