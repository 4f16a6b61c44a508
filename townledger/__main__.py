"""Entry point for ``python -m townledger``."""

from townledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
