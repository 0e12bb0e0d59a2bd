import sys

from clerkwork.llm.cli import main

sys.exit(main())
