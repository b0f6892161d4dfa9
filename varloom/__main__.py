"""``python -m varloom <command> ...``: see :mod:`varloom.cli`."""

from varloom.cli import main

main()
