"""Rule-based quality filtering: threshold rules compiled into a single expression of built-in Spark functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.llm.columns import NOT_SPACE, SPACE, let

# The most frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())
SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure``, or its ratio to the measure ``per``, is within the inclusive bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, measures: Column) -> Column:
        """Return whether the rule is violated. Integer cross-multiplication avoids rounding and lets 0/0 pass."""

        def compare_to(bound: float) -> Column:
            numerator, denominator = (
                Fraction(bound).limit_denominator().as_integer_ratio()
            )
            return (
                measures[self.measure] * denominator
                - (measures[self.per] if self.per else 1) * numerator
            )

        too_low = (
            F.lit(False) if self.at_least is None else compare_to(self.at_least) < 0
        )
        too_high = (
            F.lit(False) if self.at_most is None else compare_to(self.at_most) > 0
        )
        return too_low | too_high


# Rules that apply regardless of language or content type.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("many_symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("many_capitals", "n_capitals", per="word_chars", at_most=0.3),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.05),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.4),
    Rule("short_lines", "n_words", per="n_lines", at_least=3),
)


def _filter_repeated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Their natural sort order must be by that key first."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                [key(F.get(ordered, i + step)) for step in (-1, 1)]
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting the trigrams keeps this O(n log n).

    Trigrams are first sorted as packed integers, with a hash in the high bits and the position in the low bits.
    Only those with a duplicate hash are compared as strings.
    """

    def unpack_trigram(key: Column) -> Column:
        i = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("phrase"),
            i.alias("start"),
        )

    packed_keys = F.transform(
        F.slice(words, 3, F.size(words)),
        lambda last_word, i: F.shiftleft(
            F.xxhash64(words[i], words[i + 1], last_word), 32
        )
        + i,
    )
    candidates = F.transform(
        _filter_repeated(packed_keys, lambda key: F.shiftright(key, 32)), unpack_trigram
    )
    starts = _filter_repeated(candidates, lambda trigram: trigram.phrase).start
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _compute_measures(
    text: Column, words: Column, lines: Column, stop_words: frozenset[str]
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
        ),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def assess_quality(
    text: Column | str,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: frozenset[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the full text's ``measures``, its ``broken_rules`` by name, and ``kept`` (no violations).

    The measures are ``n_words`` (whitespace-delimited), ``word_chars``, ``n_symbols``, ``n_capitals``,
    ``n_stop_words``, ``n_repeat_words``, ``n_lines`` (non-blank) and ``n_dup_lines`` (duplicates of an earlier line).
    For a corpus in other languages, pass its stop words in lowercase.

    A null text is treated as empty: all measures are 0 and it fails as too short. The result depends only on the
    text, so duplicate rows get the same result and other columns have no effect. No shuffle or UDF is needed.
    """
    text = F.coalesce(text, F.lit(""))
    tokenized = F.struct(
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias(
            "lines"
        ),
    )

    def apply_rules(measures: Column) -> Column:
        names = F.array(
            *(F.when(rule.is_broken(measures), rule.name) for rule in rules)
        ).cast("array<string>")
        failed = F.array_compact(names)
        return F.struct(
            measures.alias("measures"),
            failed.alias("broken_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    return let(
        let(
            tokenized,
            lambda parts: _compute_measures(text, parts.words, parts.lines, stop_words),
        ),
        apply_rules,
    )
