"""Which of the given table folders holds the odd rows."""

import os


def varied_dataset(root: str) -> str:
    """The small copy of the tables with nulls and repeated rows, else sf0.01."""
    return "odd" if os.path.isdir(os.path.join(root, "odd")) else "sf0.01"
