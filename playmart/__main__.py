import sys

from playmart.cli import main

sys.exit(main())
