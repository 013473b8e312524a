"""Command-line entry point."""

from cellartext.cli import main

if __name__ == "__main__":
    main()
