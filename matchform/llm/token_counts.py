"""Token counts of document sections.

A document is encoded once, as a whole, so its tokens are those that a model
will see.  Each token's character span is then joined to the sections it falls
in.  A token that crosses a boundary counts for the section that holds its last
character: tokens of the usual vocabularies start with the white space before
a word, so that is where the word is.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import map_text

# The pattern that byte-level BPE vocabularies of 50,000 tokens split texts by.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern can't take in runs of white space of any length, so long ones are cut out before it is applied.
LONG_TEXT = 100_000
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

SECTIONS = "array<struct<section:int,start:int,end:int,n_tokens:int>>"


@lru_cache(maxsize=2)
def load_vocabulary(ranks: bytes, pattern: str = PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file's content, and the length of each token in bytes."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    lengths[list(tokens.values())] = [len(token) for token in tokens]
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=tokens, special_tokens={}), lengths


def line_starts(data: np.ndarray) -> np.ndarray:
    """The first byte of each line of a text; a line feed ends its line."""
    starts = np.append(0, np.flatnonzero(data == 10) + 1)
    return starts[starts < len(data)]


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text of any kind.

    The pattern makes one piece of a run of white space, without its last
    character if a word follows; long runs are given to the encoder as such pieces.
    """
    tokens, start = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= LONG_TEXT else ():
        end = run.end() - (run.end() < len(text))
        tokens += encoder.encode_ordinary(text[start : run.start()])
        tokens += encoder._core_bpe.encode_single_piece(text[run.start() : end].encode())
        start = end
    return tokens + encoder.encode_ordinary(text[start:])


def section_tokens(text: str | None, ranks: bytes) -> tuple[int, np.ndarray]:
    """The number of tokens of a text, and a column for each line: its number, first character, end and tokens."""
    if not text:
        return 0, np.zeros((4, 0), np.int32)
    encoder, lengths = load_vocabulary(ranks)
    data = np.frombuffer(text.encode(), np.uint8)
    last = np.cumsum(lengths[np.array(encode(encoder, text), np.int32)]) - 1
    starts = line_starts(data)
    counts = np.diff(np.searchsorted(last, np.append(starts, len(data))))
    # Bytes of the form 10xxxxxx continue a character.
    characters = starts if len(text) == len(data) else np.append(0, np.cumsum(data & 0xC0 != 0x80))[starts]
    return len(last), np.array([np.arange(len(starts)), characters, np.append(characters[1:], len(text)), counts], np.int32)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """For each row doc_id, n_tokens and sections: every line's character span and tokens.

    ``vocabulary`` is the path of a rank file that the calling process can
    read.  The tokens of the sections sum to n_tokens.  Null and empty texts
    have no tokens and no sections; an empty line has the token of its line
    feed, or none if a token of the next line took it in.  Repeated rows are
    counted each; other columns are ignored.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [section_tokens(text.as_py(), ranks) for text in column]
        ends = np.cumsum([0, *(sections.shape[1] for _, sections in found)], dtype=np.int32)
        fields = np.concatenate([sections for _, sections in found] or [np.zeros((4, 0), np.int32)], axis=1)
        sections = pa.StructArray.from_arrays([pa.array(x) for x in fields], ["section", "start", "end", "n_tokens"])
        return [pa.array([n for n, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), sections)]

    return map_text(docs, f"n_tokens long, sections {SECTIONS}", compute)


def by_section(counted: DataFrame) -> DataFrame:
    """One row for each section of the documents that `count_tokens` returned; a document without any keeps one row."""
    return counted.select("doc_id", "n_tokens", F.explode_outer("sections").alias("part")).select(
        "doc_id", F.col("n_tokens").alias("document_tokens"), "part.*"
    )
