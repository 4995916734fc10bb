"""CLI entry point for `python -m curbrate`."""

from curbrate.cli import main

if __name__ == "__main__":
    main()
