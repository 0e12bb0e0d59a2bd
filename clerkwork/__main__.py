import sys

from clerkwork.cli import main

sys.exit(main())
