"""Run a job: ``python -m gamepulse <job> --help``."""

from gamepulse.cli import main

main()
