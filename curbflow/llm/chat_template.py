"""Chat template: turn markers, text escaping and tokenization."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from pathlib import Path

import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Template:
    """Formats a turn as `start`, role, `body`, text, `end`. Each marker is one special token.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker and `reserved` string. This prevents special token injection and is reversible.
    """

    start: str = "<s>"
    body: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        control_strings = [*self.markers, *self.reserved]
        if len(set(self.markers)) < 3 or any(
            len(s) < 2 or "\\" in s for s in control_strings
        ):
            raise ValueError(
                "control strings must differ, have two characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.start, self.body, self.end

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in a text column."""
        control_strings = (*self.markers, *self.reserved)
        pattern = "|".join(
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in control_strings
        )
        return F.regexp_replace(text, rf"\\|{pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def tokenizer(self, ranks_path: str | None = None) -> tiktoken.Encoding:
        """Load a tokenizer from a byte-level BPE rank file and append the three marker tokens.

        Defaults to `byte_bpe_50k.tiktoken` in the TOKENIZER_DIR directory. The file is only needed
        on the driver.
        """
        path = Path(
            ranks_path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        entries = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        first_special_id = max(ranks.values()) + 1
        return tiktoken.Encoding(
            f"{path.stem} for chats",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={
                marker: first_special_id + i for i, marker in enumerate(self.markers)
            },
        )
