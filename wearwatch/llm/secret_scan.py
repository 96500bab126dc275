"""Finding credentials in text, with SQL functions only.

Three patterns find secrets by their form. Beyond those, every long unbroken token is scored by two first-order
character Markov models, one of random strings and one of ordinary identifiers, and reported if the first explains it
far better. Scanning is one pass without a shuffle; the model is a fixed table of 66 by 66 numbers.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    initcap,
    inline,
    instr,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    sha2,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from wearwatch.llm.columns import let
from wearwatch.llm.corpus import bounded_sample
from wearwatch.runtime import materialize

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_WORD_PAIR = "(?<![A-Za-z])[A-Za-z]{1,32} [A-Za-z]{1,32}"

# Each kind's pattern, and the least length of its first group. Shorter matches are dropped, not tried again.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)

MIN_TOKEN_CHARS = 20
MIN_LOG_RATIO = 10.0

# Common words of program identifiers and paths, which prose alone would not teach.
IDENTIFIER_WORDS = """
    abstract access account adapter add address application array async attribute auth background base buffer build
    by byte cache callback channel check class client close column com command component config connection content
    context controller convert count create current data debug default delete description directory display document
    element enable engine error event exception execute expression factory field file filter find first format from
    function generate get group handler header http image import index info initialize input instance interface item
    java job json key label layout length level library list load local manager map max message method min model module
    name network new node number object offset option org output package parameter parse path policy position process
    project property provider public query queue read record register remove request resource response result return
    row schema security select server service session set size source spring src start state status storage stream
    string system table target template test text thread time to type update url user util validate value version view
    window with work write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of `ALPHABET`, row by row: log P(second | first) in random strings less that in identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """The log-likelihood ratio of a string over `ALPHABET`; above 0, it looks more random than ordinary."""
        table = expr(f"array({', '.join(f'{ratio!r}D' for ratio in self.log_ratios)})")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda total, pair: total + table[pair],
        )


def train_model(samples: DataFrame, smoothing: float = 20.0) -> RandomnessModel:
    """Fit both Markov models to rows of a string `sample` and a boolean `is_random`.

    Characters outside `ALPHABET` break a sample into pieces, and rows with a null are skipped. A model backs off to
    its own character frequencies with the weight of `smoothing` transitions. Unless both classes have samples, all
    strings score 0.
    """
    pieces = regexp_extract_all("sample", lit(f"{_TOKEN_CHAR}{{2,}}"), 0)
    tokens = samples.filter(col("is_random").isNotNull()).select(
        "is_random", explode(pieces).alias("token")
    )
    pairs = tokens.select(
        "is_random", explode(_transition_indices(col("token"))).alias("pair")
    )
    counts = {True: [0] * len(ALPHABET) ** 2, False: [0] * len(ALPHABET) ** 2}
    for is_random, pair, count in pairs.groupBy("is_random", "pair").count().collect():
        counts[is_random][pair] = count
    if not all(map(any, counts.values())):
        return RandomnessModel((0.0,) * len(ALPHABET) ** 2)
    random, ordinary = (
        _transition_probabilities(counts[is_random], smoothing)
        for is_random in (True, False)
    )
    return RandomnessModel(
        tuple(math.log(one / other) for one, other in zip(random, ordinary))
    )


def _transition_probabilities(counts: list[int], smoothing: float) -> list[float]:
    size, total = len(ALPHABET), sum(counts)
    overall = [
        (sum(counts[second::size]) + 1) / (total + size) for second in range(size)
    ]
    row_totals = [
        sum(counts[first * size : (first + 1) * size]) for first in range(size)
    ]
    return [
        (count + smoothing * overall[pair % size])
        / (row_totals[pair // size] + smoothing)
        for pair, count in enumerate(counts)
    ]


def build_training_samples(
    docs: DataFrame, documents: int = 1000, phrases: int = 32
) -> DataFrame:
    """Training rows for a corpus that has no labels of its own, from at most `documents` texts drawn by their hash.

    Up to `phrases` word pairs, drawn from anywhere in each text, are joined with `IDENTIFIER_WORDS` in the usual styles
    of identifiers, and digests of the pairs are written in the usual encodings of keys. Runs of one character, as in
    rulers and placeholders, are ordinary too.
    """
    texts = docs.select(xxhash64("text", "doc_id").alias("draw"), "text")
    diced = transform(
        regexp_extract_all("text", lit(_WORD_PAIR), 0),
        lambda pair: struct(xxhash64(pair, "draw").alias("turn"), pair.alias("pair")),
    )
    drawn = texts.select("draw", F.slice(sort_array(diced), 1, phrases).alias("pairs"))
    pairs = bounded_sample(drawn, col("draw"), documents).select(inline("pairs"))
    pairs = materialize(pairs.select("pair", xxhash64("turn").alias("dice")))

    def pick(options: Column, die: int) -> Column:
        return options[pmod(shiftright("dice", 10 * die), F.size(options))]

    common = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    number = when(col("dice") % 11 == 0, pmod("dice", lit(2100)))
    phrase = concat_ws(
        " ", pick(common, 0), lower("pair"), pick(common, 1), pick(common, 2), number
    )
    cases = array("words", "words", initcap("words"), initcap("words"), upper("words"))
    identifier = replace(
        pick(cases, 3), lit(" "), pick(lit(["", "", "_", "_", "-", "/"]), 4)
    )
    filler = repeat(pick(split(lit(ALPHABET), ""), 0), 3)
    ordinary = (
        pairs.withColumn("words", phrase)
        .select(identifier.alias("sample"))
        .union(pairs.select(filler))
    )

    keys = pairs.withColumn("hex", sha2(col("dice").cast("string"), 256))
    keys = keys.withColumn("base64", base64(unhex("hex"))).withColumn(
        "plain", translate("base64", "+/", "")
    )
    url_safe = translate("base64", "+/", "-_")
    encodings = array(
        "hex", upper("hex"), "base64", url_safe, "plain", upper("plain"), lower("plain")
    )
    return ordinary.withColumn("is_random", lit(False)).union(
        keys.select(pick(encodings, 0), lit(True))
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_chars: int = MIN_TOKEN_CHARS,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add `secrets`, in place of any column of that name: (kind, start, end) in each whole text, by start and kind.

    Places count code points, with the end exclusive. Matches of one kind do not overlap; those of different kinds
    may. A 'random' span is a run of at least `min_chars` of `ALPHABET` that scores `min_log_ratio` or more and that
    the 'access' and 'hex' patterns do not already match whole. Null texts have no spans; every row stands alone.
    """
    text = coalesce("text", lit(""))
    known_form = f"^(?:{PATTERNS['access'][0]}|{PATTERNS['hex'][0]})$"

    def is_random(token: Column) -> Column:
        return (model.score(token) >= min_log_ratio) & ~token.rlike(known_form)

    def long_enough(pattern: str, least: int) -> Callable[[Column], Column]:
        return lambda match: length(regexp_extract(match, pattern, 1)) >= least

    searches = [
        (pattern, long_enough(pattern, least)) for pattern, least in PATTERNS.values()
    ]
    searches.append((f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{min_chars},}}", is_random))
    spans = sort_array(
        concat(
            *(
                _find_match_spans(text, rank, *search)
                for rank, search in enumerate(searches)
            )
        )
    )
    named = transform(
        spans,
        lambda span: struct(
            lit(list(KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.withColumn("secrets", named)


def _transition_indices(token: Column) -> Column:
    """The table positions of the successive character pairs of a string over `ALPHABET`."""
    codes = transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character) - 1
    )
    return let(
        codes,
        lambda code: transform(
            F.slice(code, 2, F.size(code)),
            lambda second, at: code[at] * len(ALPHABET) + second,
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Inclusive prefix sums of a non-empty array, by doubling: n log n steps, where appending would take n squared."""

    def add_earlier(sums: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return transform(
            sums, lambda total, at: total + coalesce(get(sums, at - reach), lit(0))
        )

    return let(
        values,
        lambda own: aggregate(
            sequence(lit(0), floor(log2(F.size(own)))), own, add_earlier
        ),
    )


def _find_match_spans(
    text: Column, rank: int, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """(start, rank, end) of the valid matches. Their places follow from their lengths and those of the gaps."""

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: when(
                is_valid(match),
                struct(
                    (end - length(match)).alias("start"),
                    lit(rank).alias("rank"),
                    end.alias("end"),
                ),
            ),
        )
        return when(
            F.size(matches) > 0, F.filter(spans, lambda span: span.isNotNull())
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)
