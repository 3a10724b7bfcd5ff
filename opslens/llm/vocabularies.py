"""Helpers for locating, validating and broadcasting tokenizer files."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, which only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def is_plain_byte_bpe(config: dict) -> bool:
    """Return whether a ``tokenizers`` config uses only byte-level splitting and BPE merges."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not config["normalizer"]
        and required_settings.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(map(model.get, unsupported_options))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
