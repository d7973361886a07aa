"""Test quality metrics against a pure Python reference and each rule on synthetic low-quality text."""

import random
from collections import Counter

from smeltery.llm import queries
from smeltery.llm.quality_rules import PROSE_RULES, Rule, assess_quality
from tests.llm.support import generate_text, make_documents_df, split_words
from tests.support import get_executed_plan

VALID_TEXT = generate_text(1, 100)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{VALID_TEXT} {VALID_TEXT}",
    "odd_word_length": f"{VALID_TEXT} {'x' * 1000}",
    "many_symbols": VALID_TEXT.replace(" ", "# ", 11),
    "many_capitals": VALID_TEXT.upper(),
    "few_stop_words": VALID_TEXT.replace(" ", "x "),
    "repeated_lines": VALID_TEXT + "\nread more" * 5,
    "short_lines": "\n".join(
        f"{word}{' ' * i}" for i, word in enumerate(VALID_TEXT.split())
    ),
}


def collect_verdicts(spark, texts, **options):
    verdicts_df = make_documents_df(
        spark, enumerate(texts), "kept", "words", "x"
    ).select("doc_id", assess_quality("text", **options))
    return [verdict for _, verdict in sorted(verdicts_df.collect())]


def plain_measures(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aA#🙂\xa0  \n\r\x0b", k=rng.randrange(120)))
        for _ in range(200)
    ]
    texts += [
        None,
        "",
        "a",
        "a a a",
        "a a a a",
        "\n\n \n \n",
        generate_text(2, 150_000),
        "again " * 100_000,
    ]
    assert [verdict.measures[:6] for verdict in collect_verdicts(spark, texts)] == list(
        map(plain_measures, texts)
    )


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in PROSE_RULES]
    verdicts = collect_verdicts(spark, [*LOW_QUALITY_TEXTS.values(), None, ""])
    assert [verdict[1:] for verdict in verdicts] == [
        ([name], False) for name in [*LOW_QUALITY_TEXTS, "too_short", "too_short"]
    ]


def test_valid_text_passes_including_at_rule_thresholds(spark):
    texts = [
        VALID_TEXT,
        VALID_TEXT,
        generate_text(1, 50),
        generate_text(1, 90, "de"),
        generate_text(1, 90, "es"),
        VALID_TEXT.replace(" ", "# ", 10),
    ]
    assert all(verdict.kept for verdict in collect_verdicts(spark, texts))


def test_rules_and_stop_words_are_configurable(spark):
    rules = [Rule("third", "n_stop_words", per="n_words", at_least=1 / 3)]
    verdicts = collect_verdicts(
        spark, ["Och b c", "och b c d"], rules=rules, stop_words=frozenset(["och"])
    )
    assert [verdict.kept for verdict in verdicts] == [True, False]
    assert collect_verdicts(spark, [None], rules=[])[0].kept


def test_plan_contains_only_scan_and_projections(spark, sample):
    plan = get_executed_plan(queries.quality_verdicts(spark, sample))
    assert not any(
        node in plan for node in ("Exchange", "Python", "Generate", "Aggregate")
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
