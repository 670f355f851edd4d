import sys

from roadgrid.cli import main

sys.exit(main())
