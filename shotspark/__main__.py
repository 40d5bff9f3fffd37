"""Entry point for ``python -m shotspark`` and ``spark-submit``."""

from shotspark.cli import main

if __name__ == "__main__":
    main()
