"""Command-line interface with one subcommand per job, for cron or any other scheduler. Exits non-zero on failure."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from kilnbook.cli import credit, general
