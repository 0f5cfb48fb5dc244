"""Entry point for `python -m barwright` and `spark-submit`."""

from barwright.cli import main

if __name__ == "__main__":
    main()
