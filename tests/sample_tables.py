"""Where the tests find their input tables."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of input tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_DIR, name)
