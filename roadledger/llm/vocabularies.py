"""Finding and loading the files of ready-made tokenizers."""

import os
from pathlib import Path

from tokenizers import Tokenizer


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """A file in ``folder``, by default the one that the environment variable ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder) / name


def load_task_tokenizer(model: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads, and keeps to the one core that a task has."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
