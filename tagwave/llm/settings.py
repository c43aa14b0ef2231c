"""Where tokenizer files lie."""

from __future__ import annotations

import os


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that the
    environment variable TOKENIZER_DIR names. Every executor needs the folder
    at the same path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
