"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary. A text is compressed with every dictionary and assigned the
language with the smallest output. The prediction is rejected if the margin over the runner-up is too small.
"""

import re
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from wearwatch.errors import InvalidInputError
from wearwatch.llm.corpus import with_derived_columns
from wearwatch.runtime import materialize

UNDETERMINED = "und"
MIN_MARGIN = 0.01
MAX_LANGUAGES = 256

# Compress in chunks of this size; otherwise a long text would mostly match against itself instead of the dictionary.
CHUNK_BYTES = 4096
# Zstandard stores a chunk uncompressed unless it saves enough. Padding forces compression, so short texts still differ.
_CHUNK_PADDING = bytes(64)

_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)
_WORD_CHARACTER = re.compile(r"[^\W\d_]")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def train_dictionaries(
    labelled: DataFrame, excerpts: int = 512, excerpt_chars: int = 512
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` from a sample of at most `excerpts` distinct texts per language.

    Sampling uses a hash of the text, so it is independent of ids, row order and duplicates. Rows with a null language
    or no letters are ignored.
    """
    valid_df = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text")
    start = 1 + pmod(
        shiftright(text_hash, 24), greatest(length("text") - excerpt_chars + 1, lit(1))
    )
    candidates = valid_df.select(
        "lang",
        pmod(text_hash, lit(excerpts)).alias("slot"),
        struct(
            text_hash, substring("text", start, excerpt_chars).alias("excerpt")
        ).alias("drawn"),
    )
    sample = materialize(
        candidates.groupBy("lang", "slot").agg(
            F.min("drawn")["excerpt"].alias("excerpt")
        )
    )
    if sample.select("lang").distinct().count() > MAX_LANGUAGES:
        raise InvalidInputError(f"The labels name more than {MAX_LANGUAGES} languages.")
    excerpts_by_lang = {}
    for lang, _, excerpt in sorted(sample.collect()):
        excerpts_by_lang.setdefault(lang, []).append(_normalise_text(excerpt))
    return {lang: b"\n".join(texts) for lang, texts in excerpts_by_lang.items()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns, replacing any existing columns with the same names.

    The score, from 0 to 1, is the relative size reduction of the best dictionary over the runner-up, which may be the
    no-dictionary baseline. Rows below `min_margin` are rejected but still report their best language; ties are broken
    alphabetically. Null texts, texts with no letters, and all texts when `dictionaries` is empty are rejected as 'und'
    with score 0.
    """
    prediction = _make_classifier(dictionaries, min_margin)("text")
    return with_derived_columns(
        docs,
        prediction,
        lambda result: {name: result[name] for name in _PREDICTION_TYPE.names},
    )


def drop_rejected(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that `identify_language` does not reject, unchanged."""
    return docs.filter(~_make_classifier(dictionaries, min_margin)("text")["rejected"])


def _make_classifier(dictionaries: Mapping[str, bytes], min_margin: float) -> Callable:
    languages = sorted(dictionaries)
    contents = [dictionaries[lang] for lang in languages]

    def predict(text: str | None, compressors: list) -> tuple[str, float, bool]:
        if not (
            languages
            and text
            and any(match[0].isalpha() for match in _WORD_CHARACTER.finditer(text))
        ):
            return UNDETERMINED, 0.0, True
        data = _normalise_text(text)
        *sizes, baseline_size = (
            _compressed_size(data, compressor) for compressor in compressors
        )
        best_size, *other_sizes = sorted(sizes)
        margin = max(0.0, 1 - best_size / min([*other_sizes, baseline_size]))
        return languages[sizes.index(best_size)], margin, margin < min_margin

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_make_compressor(content) for content in (*contents, b"")]
        for texts in batches:
            yield pa.array(
                [predict(text.as_py(), compressors) for text in texts], _PREDICTION_TYPE
            )

    return classify


def _normalise_text(text: str) -> bytes:
    """Lowercase and strip ASCII digits and punctuation, which carry little language signal but skew the sizes."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY_TABLE).split(), b""]
    )


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    overhead = len(compressor.compress(_CHUNK_PADDING))
    offsets = range(0, len(data), CHUNK_BYTES)
    return max(
        1,
        sum(
            len(compressor.compress(data[i : i + CHUNK_BYTES] + _CHUNK_PADDING))
            - overhead
            for i in offsets
        ),
    )


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that omits the magic number, size and checksum, which would dilute short texts' margins.

    The match search is deliberately deep. With a full dictionary, a shallow search picks short, distant matches that
    cost as much as they save, so a short text compresses no better with its own language than with no dictionary.
    """
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=20,
        hash_log=18,
        chain_log=18,
        search_log=6,
        min_match=4,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
