"""Entry point for ``python -m scorelake`` and spark-submit."""

from scorelake.cli import main

if __name__ == "__main__":
    main()
