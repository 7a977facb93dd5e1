"""Path resolution for tokenizer vocabulary files."""

from __future__ import annotations

import os

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def resolve_vocabulary_path(file: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``. Paths are returned unchanged."""
    if "/" in file:
        return file
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give the path of {file}, or name its folder in {TOKENIZER_DIR_ENV_VAR}"
        )
    base_dir = os.environ[TOKENIZER_DIR_ENV_VAR]
    # Without a URI scheme, a cluster would use its default file system instead of the local one.
    return (
        f"{base_dir}/{file}"
        if "://" in base_dir
        else f"file://{os.path.abspath(base_dir)}/{file}"
    )
