"""Heuristic quality filtering: a table of thresholds, compiled into one projection of built-in functions.

The default signals and bounds follow Rae et al. (2021), "Scaling Language Models", appendix A.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from crashline.llm.rows import with_struct_fields
from crashline.llm.text import STOP_WORDS, WORD_PATTERN, let, words

# Maps each ratio to its (numerator, denominator) counts. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(count for pair in RATIOS.values() for count in reversed(pair))
)

_REPEAT_WINDOW = 3
_START_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class QualityRule:
    """A row of the threshold table. A text passes if its signal is within the inclusive bounds."""

    name: str
    signal: str
    least: float | None = None
    most: float | None = None

    def __post_init__(self):
        if self.signal not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"rule {self.name}: {self.signal} is not one of {', '.join((*COUNTS, *RATIOS))}"
            )
        if self.least is None and self.most is None:
            raise ValueError(f"rule {self.name} has no bound")

    def is_broken(self, value: Column) -> Column:
        return coalesce(
            (value < lit(self.least)) | (value > lit(self.most)), lit(False)
        )


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_words", "repeat_word_ratio", most=0.5),
    QualityRule("odd_word_length", "mean_word_length", least=3, most=10),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("mostly_capitals", "capital_ratio", most=0.5),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.02),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.5),
    QualityRule("only_bullets", "bullet_line_ratio", most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", most=0.3),
)


def rules_from_table(thresholds: DataFrame) -> list[QualityRule]:
    """Load rules from a manually maintained (name, signal, least, most) table. A null bound means unbounded."""
    return [
        QualityRule(*row)
        for row in thresholds.selectExpr(
            "name", "signal", "double(least)", "double(most)"
        ).collect()
    ]


def apply_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Add the COUNTS and RATIOS of the full `text`, the `failed_rules` names and a `kept` flag to `docs`.

    Rows are evaluated independently, so duplicates get the same result. Other columns may contain any value, including
    null, and are overwritten if they share a result column's name. Null text is treated as empty: all signals are 0.
    Bounds are inclusive. Runtime is O(n log n) in the words per text. Empty input produces empty output.
    """
    return with_struct_fields(docs, compile_rules(col("text"), rules))


def filter_passing_documents(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that `apply_rules` would mark as `kept`, without adding columns."""
    return docs.filter(compile_rules(col("text"), rules)["kept"])


def compile_rules(text: Column, rules: Sequence[QualityRule]) -> Column:
    """Compile all rules into a single struct expression that splits the text only once."""

    def evaluate_rules(counts: Column) -> Column:
        signals = {name: counts[name] for name in COUNTS}
        for name, (numerator, denominator) in RATIOS.items():
            signals[name] = coalesce(
                try_divide(counts[numerator], counts[denominator]), lit(0.0)
            )
        violations = array(
            *(when(rule.is_broken(signals[rule.signal]), rule.name) for rule in rules)
        )
        failed_rules = array_compact(violations.cast("array<string>"))
        fields = {
            **signals,
            "failed_rules": failed_rules,
            "kept": size(failed_rules) == 0,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        words(text),
        lambda tokens: let(
            non_blank_lines, lambda lines: _compute_counts(text, tokens, lines)
        ),
    )
    return let(counts, evaluate_rules)


def _compute_counts(text: Column, tokens: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_if(items: Column, condition: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, condition))

    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_stop_words": count_if(
            tokens, lambda word: lower(word).isin(sorted(STOP_WORDS))
        ),
        "n_repeat_words": _words_in_repeated_windows(tokens),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_if(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")),
        "n_ellipsis_lines": count_if(
            lines, lambda line: line.rlike(r"[.…](?<=\.\.\.|…)\s*$")
        ),
    }
    return struct(*(counts[name].cast("bigint").alias(name) for name in COUNTS))


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Sorting makes duplicates adjacent. Each n-gram is first packed into a bigint, with its hash in the high 32 bits and
    its start offset in the low 32 bits, so only the few that share a hash need to be compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_REPEAT_WINDOW)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return xxhash64(*get_ngram(start)).bitwiseAND(~_START_MASK).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_START_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(lit(_REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    packed_ngrams = transform(
        F.slice(tokens, 1, greatest(size(tokens) - _REPEAT_WINDOW + 1, lit(0))),
        pack_ngram,
    )
    candidates = _filter_to_duplicates(
        packed_ngrams, lambda packed: packed.bitwiseAND(~_START_MASK)
    )
    duplicates = _filter_to_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. `key` must be their primary sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
