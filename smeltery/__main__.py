import sys

from smeltery.cli import main

sys.exit(main())
