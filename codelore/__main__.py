"""Entry point for `python -m codelore`."""

from codelore.cli import main

if __name__ == "__main__":
    main()
