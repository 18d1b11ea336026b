import sys

from reelwise.cli import main

sys.exit(main())
