"""Entry point for ``python -m civicflow`` and the application file for ``spark-submit``."""

from civicflow.cli import main

if __name__ == "__main__":
    main()
