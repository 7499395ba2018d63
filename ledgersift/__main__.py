import sys

from ledgersift.cli import main

sys.exit(main())
