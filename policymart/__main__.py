"""The entry point for ``python -m policymart`` and for spark-submit."""

from policymart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
