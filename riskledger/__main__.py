"""Entry point for ``python -m riskledger`` and for spark-submit."""

from riskledger.cli import main

if __name__ == "__main__":
    main()
