"""Holdout fold assignment and vocabulary file lookup."""

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def in_fold(key_col: str, fold: int, num_folds: int) -> Column:
    """Check whether the key string's CRC-32 modulo ``num_folds`` is ``fold``. False if null."""
    return (F.crc32(F.col(key_col).cast("string")) % num_folds).eqNullSafe(fold)


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(f"give the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(tokenizer_dir, name)
