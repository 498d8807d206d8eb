import sys

from acrewise.cli import main

sys.exit(main())
