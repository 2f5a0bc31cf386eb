"""Entry point for `python -m bestiary` and `spark-submit bestiary/__main__.py`."""

from bestiary.cli import main

if __name__ == "__main__":
    main()
