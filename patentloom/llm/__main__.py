import sys

from patentloom.llm.cli import main

sys.exit(main())
