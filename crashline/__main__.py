import sys

from crashline.cli import main

sys.exit(main())
