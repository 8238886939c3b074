import sys

from widewright.cli import main

sys.exit(main())
