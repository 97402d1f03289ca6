import sys

from shelfspark.cli import main

sys.exit(main())
