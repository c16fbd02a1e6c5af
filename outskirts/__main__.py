"""Entry point: run `python -m outskirts`, or pass this file to `spark-submit`."""

from outskirts.cli import main

if __name__ == "__main__":
    main()
