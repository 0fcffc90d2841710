"""Entry point for ``python -m fluebook``. See :mod:`fluebook.cli`."""

import sys

from fluebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
