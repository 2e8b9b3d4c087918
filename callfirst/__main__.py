"""The entry point for ``python -m callfirst`` and ``spark-submit``."""

from callfirst.cli import main

if __name__ == "__main__":
    main()
