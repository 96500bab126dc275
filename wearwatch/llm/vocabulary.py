"""A common interface for tiktoken, Hugging Face Tokenizers and SentencePiece tokenizer files."""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from wearwatch.errors import InvalidInputError, MissingInputError

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

# Pre-tokenization regex that byte-level BPE rank files expect to be applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CHUNK_CHARS = 16_384

_UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \n])", re.DOTALL)


class Codec(NamedTuple):
    """A loaded tokenizer with `size` token ids. Special token strings in the input are encoded as ordinary text."""

    encode: Callable[[str], Sequence[int]]
    decode: Callable[[list[int]], str]
    end_id: int
    size: int

    @property
    def dtype(self) -> np.dtype:
        """The little-endian dtype used to store token ids."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. They are serialized with the tasks, so only the driver needs the file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a .tiktoken, .json or .model file. Defaults to `DEFAULT_FILE` in the TOKENIZER_DIR directory."""
        file = Path(
            path or os.path.join(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_FILE)
        )
        if file.suffix not in _LOADERS:
            raise InvalidInputError(
                f"A tokenizer file must end in one of {', '.join(_LOADERS)}."
            )
        if not file.is_file():
            raise MissingInputError(
                f"No tokenizer file at {file}. Name one, or set TOKENIZER_DIR."
            )
        return cls(file.suffix, file.read_bytes())

    def load(self) -> Codec:
        """Build the tokenizer."""
        return _LOADERS[self.suffix](self.content)


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split at `SPLIT_PATTERN` boundaries so token ids are unchanged. A run is only split if it fills a whole chunk.

    tiktoken overflows its stack or takes quadratic time on very long unbroken runs.
    """
    start = 0
    while len(text) - start > MAX_CHUNK_CHARS:
        match = _UP_TO_LAST_WORD_END.match(text, start, start + MAX_CHUNK_CHARS)
        end = match.end() if match else start + MAX_CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def _load_tiktoken(content: bytes) -> Codec:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        ids = []
        for chunk in _split_into_chunks(text):
            ids += encoding.encode_ordinary(chunk)
        return ids

    return Codec(encode, encoding.decode, encoding.n_vocab, encoding.n_vocab + 1)


def _load_tokenizer_json(content: bytes) -> Codec:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    size = tokenizer.get_vocab_size()
    end_id = tokenizer.token_to_id(END_OF_TEXT)
    if end_id is None:
        size, end_id = size + 1, size
    return Codec(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        tokenizer.decode,
        end_id,
        size,
    )


def _load_sentencepiece(content: bytes) -> Codec:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return Codec(
        processor.encode, processor.decode, processor.eos_id(), processor.vocab_size()
    )


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece,
}
