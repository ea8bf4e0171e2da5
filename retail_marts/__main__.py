import sys

from retail_marts.cli import main

sys.exit(main())
