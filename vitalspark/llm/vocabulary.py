"""Byte-level BPE vocabularies kept as rank files: one base64 token and its id per line."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary cuts a text into pre-tokens: contractions, then runs of letters,
# digits or signs with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"\t-\r \x85\xa0  -     　"


def shared_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file at ``path`` (by default in the folder ``TOKENIZER_DIR``), sent to the executors.

    A vocabulary is a fixed file of a few MB; it does not grow with the documents.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Id of each token."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def encoding(content: bytes, split: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoder for the ranks in ``content``, built once in each Python worker."""
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=parse_ranks(content), special_tokens={})


def pre_tokens() -> regex.Pattern:
    """``SPLIT_PATTERN`` with white space spelled out, so that control characters are not taken for it."""
    spelled = SPLIT_PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]")
    return regex.compile(spelled)
