"""Entry point for ``python -m meterlab`` and ``spark-submit``."""

from meterlab.cli import main

if __name__ == "__main__":
    main()
