"""Tests for quality metrics against a Python reference, and rule ordering and short-circuiting."""

import random
import unicodedata
from collections import Counter

from pyspark.sql.functions import assert_true, length, repeat, sha2

from ridemill.llm.quality import (
    MEASURES,
    RULES,
    assess_quality,
    drop_low_quality,
    plan_cascade,
)
from tests.llm.corpora import (
    assert_rows,
    documents,
    generate_text,
    make_corpus_with_duplicates,
    words,
)


def reference_quality_metrics(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum(
            unicodedata.category(character) == "Lu" for character in text
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_quality_metrics_match_reference(spark):
    extra_texts = ["a a a", "a a a a", "a b c x a b c", "ab c d a bc d"]
    extra_texts += ["x\nx\n x\nx\r\n\n\nx", "#*$%&|<>!"]
    rows = [*make_corpus_with_duplicates(7), *enumerate(extra_texts)]
    result = assess_quality(documents(spark, rows), report=list(MEASURES)).drop(
        "rejected_by"
    )
    assert_rows(
        result,
        [
            (doc_id, *map(reference_quality_metrics(text).get, MEASURES))
            for doc_id, text in rows
        ],
    )


def test_each_rule_rejects_violations_and_accepts_clean_text(spark):
    clean_words = [f"word{i}" for i in range(100)]
    invalid_texts = {
        "too_short": " ".join(clean_words[:49]),
        "repeated_words": " ".join(clean_words[:26] * 2 + clean_words[52:]),
        "repeated_lines": "\n".join(["ok"] * 9 + [" ".join(clean_words)]),
        "many_symbols": " | ".join(clean_words),
        "mostly_capitals": " ".join(clean_words).upper(),
        "short_words": " ".join(chr(0x4E00 + i) for i in range(100)),
        "long_words": " ".join(word * 3 for word in clean_words),
    }
    valid_rows = [
        (None, " ".join(clean_words[:50])),
        *[(-1, " ".join(clean_words[:25] * 2 + clean_words[50:]))] * 2,
    ]
    docs = documents(
        spark, [*enumerate(invalid_texts.values()), (8, None), (9, ""), *valid_rows]
    )
    rejections = [*enumerate(invalid_texts), (8, "too_short"), (9, "too_short")]
    assert_rows(
        assess_quality(docs), rejections + [(doc_id, None) for doc_id, _ in valid_rows]
    )
    filtered = drop_low_quality(docs, sample_documents=2)
    assert filtered.columns == docs.columns
    assert_rows(filtered.select("doc_id", "text"), valid_rows)


def test_rules_are_ordered_by_rejections_per_second(spark):
    def slow_rule(doc):
        padding = repeat(doc["n_words"].cast("string"), 300_000)
        return (length(sha2(padding, 512)) > 0) & (doc["n_words"] < 60)

    rules = {
        "slow": slow_rule,
        "idle": lambda doc: doc["n_words"] < 0,
        "cheap": lambda doc: doc["n_words"] < 50,
    }
    rng = random.Random(1)
    docs = documents(spark, [(size, generate_text(rng, size)) for size in range(100)])
    cheap, slow, idle = plan_cascade(docs, rules)
    assert (cheap.rule, slow.rule, idle.rule) == ("cheap", "slow", "idle")
    assert (cheap.selectivity, slow.selectivity, idle.selectivity) == (0.5, 0.2, 0)
    assert slow.seconds > 5 * cheap.seconds


def test_cascade_short_circuits_on_first_rejection(spark, monkeypatch):
    rules = {
        "too_short": RULES["too_short"],
        "breaks_on_short": lambda doc: assert_true(doc["n_words"] >= 50).isNotNull(),
    }
    long_text = generate_text(random.Random(1), 60)
    cascade = sorted(
        plan_cascade(documents(spark, [(2, long_text)]), rules), reverse=True
    )
    monkeypatch.setattr("ridemill.llm.quality.plan_cascade", lambda *_: cascade)
    docs = documents(spark, [(1, "short"), (2, long_text)])
    assert_rows(assess_quality(docs, rules), [(1, "too_short"), (2, None)])


def test_assess_quality_handles_empty_input(spark):
    assert_rows(assess_quality(documents(spark, []), report=["n_words"]), [])
