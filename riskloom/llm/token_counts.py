"""Token counts of a document's sections from one encoding of the whole document."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the pattern sees it, in runs so long that the pattern's lookahead would give up.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_text(coder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a text, however long its runs of white space are.

    The pattern takes such a run as one unit, but for the last character if a word follows.
    Those units are therefore cut out beforehand and encoded by themselves, which changes no token.
    """
    parts, at = [], 0
    for gap in _LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        parts += [coder.encode_to_numpy(text[at: gap.start()]), np.array(coder._encode_single_piece(text[gap.start(): end]), np.uint32)]
        at = end
    parts.append(coder.encode_to_numpy(text[at:]))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def section_spans(data: bytes, separator: bytes) -> np.ndarray:
    """Bounds of the sections of a text; a separator belongs to the section that it ends."""
    cuts, at = [0], data.find(separator)
    while at >= 0:
        cuts.append(at + len(separator))
        at = data.find(separator, cuts[-1])
    if cuts[-1] < len(data) or len(cuts) == 1:
        cuts.append(len(data))
    return np.array(cuts)


def allocate(ends: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of these reach into another section.

    ``ends`` are the tokens' end bytes, one after another from 0; ``cuts`` the sections' bounds.
    A token that crosses bounds goes to the section that holds most of its bytes, the earliest
    of several.
    """
    starts = np.append(0, ends)[:-1]
    first = np.searchsorted(cuts, starts, "right") - 1
    last = np.searchsorted(cuts, ends, "left") - 1
    home = first.copy()
    crossing = np.flatnonzero(last > first)
    for t in crossing:
        held = np.diff(np.clip(cuts[first[t]: last[t] + 2], starts[t], ends[t]))
        home[t] += int(held.argmax())
    n = len(cuts) - 1
    return np.bincount(home, minlength=n), np.bincount(home[crossing], minlength=n)


def section_token_counts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                         separator: str = "\n") -> DataFrame:
    """``(id_col, section, char_start, char_end, n_tokens, n_crossing)`` for every section.

    Each text is encoded once and whole.  The tokens' byte lengths give their spans, which are
    joined to the sections between separators by a sorted interval search; see ``allocate`` for
    tokens that lie in two sections.  The counts of a text's sections add up to its own count.
    A NULL or empty text has one empty section.  Repeated rows give repeated results; other
    columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))  # a vocabulary: a few MB
    mark = separator.encode()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        sizes = np.zeros(max(ranks.value.values(), default=0) + 1, np.int64)
        for token, rank in ranks.value.items():
            sizes[rank] = len(token)
        for batch in batches:
            rows, parts = [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                data = text.encode()
                cuts = section_spans(data, mark)
                tokens, crossing = allocate(np.cumsum(sizes[encode_text(coder, text)]), cuts)
                if len(data) > len(text):  # bytes to characters: leave out continuation bytes
                    opens = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
                    cuts = np.append(0, np.cumsum(opens))[cuts]
                rows.append(np.full(len(tokens), i))
                parts.append(np.stack([np.arange(len(tokens)), cuts[:-1], cuts[1:], tokens, crossing]))
                if len(rows) == 2000 or i == len(batch) - 1:
                    values = np.concatenate(parts, axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.concatenate(rows))), *map(pa.array, values)],
                        names=["id", "section", "char_start", "char_end", "n_tokens", "n_crossing"])
                    rows, parts = [], []

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(counted, f"id {kind}, section long, char_start long, char_end long, n_tokens long, n_crossing long")
            .withColumnRenamed("id", id_col))
