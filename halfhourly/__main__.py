import sys

from halfhourly.cli import main

sys.exit(main())
