import sys

from countyscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
