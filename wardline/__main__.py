import sys

from wardline.cli import main

sys.exit(main())
