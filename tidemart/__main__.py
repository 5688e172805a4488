"""Run as `python -m tidemart COMMAND`, or pass this file to `spark-submit`."""

from tidemart.cli import main

if __name__ == "__main__":
    main()
