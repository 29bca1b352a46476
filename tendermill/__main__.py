"""Entry point for ``python -m tendermill`` and ``spark-submit``."""

from tendermill.cli import main

if __name__ == "__main__":
    main()
