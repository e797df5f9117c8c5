"""Entry point for `python -m streetledger`."""

import sys

from streetledger.cli import main

sys.exit(main())
