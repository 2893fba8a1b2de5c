"""Entry point for ``python -m sideline`` and for ``spark-submit``."""

from sideline.cli import main

if __name__ == "__main__":
    main()
