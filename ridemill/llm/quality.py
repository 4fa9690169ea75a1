"""Apply quality rules as a short-circuit cascade, using built-in Spark functions and no shuffle.

A document is kept if no rule rejects it, so rule order affects only the cost. Each rule is profiled
on a sample, and the rules are then evaluated in descending order of rejections per second.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    reflect,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ridemill.llm.columns import (
    WHITE_SPACE,
    let,
    sample_by_id_hash,
    select_texts,
    text_or_empty,
    split_words,
)

log = logging.getLogger(__name__)

SAMPLE_DOCUMENTS = 1000
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

_POSITION_MASK = (1 << 31) - 1


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def is_duplicate(element: Column, index: Column) -> Column:
        previous = get(sorted_array, index - 1)
        following = get(sorted_array, index + 1)
        return (key(element) == key(previous)) | (key(element) == key(following))

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting longs is fast, so each trigram is first packed into a long with its hash in the high
    bits and its position in the low bits. Only the few with equal hashes are then sorted and
    compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def decode_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    candidates = let(
        sort_array(transform(starts, encode_ngram)),
        lambda entries: _find_adjacent_duplicates(
            entries, lambda entry: shiftright(entry, 31)
        ),
    )
    duplicates = let(
        sort_array(transform(candidates, decode_ngram)),
        lambda ngrams: _find_adjacent_duplicates(ngrams, lambda ngram: ngram["text"]),
    )
    covered = transform(
        duplicates["start"], lambda pos: sequence(pos, pos + REPEAT_WINDOW - 1)
    )
    count = size(array_distinct(flatten(covered)))
    return when(size(words) > REPEAT_WINDOW, count).otherwise(0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != "")


def _count_duplicate_lines(text: Column) -> Column:
    def count_duplicates(lines: Column) -> Column:
        return size(F.filter(lines, lambda line, index: line == get(lines, index - 1)))

    return let(sort_array(_non_blank_lines(text)), count_duplicates)


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(f"{char_class}+"), 0)))


# Per-document measures, each computed from the text and its array of words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: _count_matching_chars(text, SYMBOL_PATTERN),
    "n_capitals": lambda text, words: _count_matching_chars(text, r"\p{Lu}"),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}

# A predicate over the named measures that is true when the document should be rejected.
Rule = Callable[[Mapping[str, Column]], Column]

RULES: dict[str, Rule] = {
    "too_short": lambda doc: doc["n_words"] < 50,
    "repeated_words": lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"],
    "repeated_lines": lambda doc: 100 * doc["n_dup_lines"] > 50 * doc["n_lines"],
    "many_symbols": lambda doc: 100 * doc["n_symbols"] > 10 * doc["n_words"],
    "mostly_capitals": lambda doc: 100 * doc["n_capitals"] > 50 * doc["word_chars"],
    "short_words": lambda doc: doc["word_chars"] < 2 * doc["n_words"],
    "long_words": lambda doc: doc["word_chars"] > 15 * doc["n_words"],
}


class RuleEstimate(NamedTuple):
    """A rule's seconds per document and its rejection rate on documents that pass earlier rules."""

    rule: str
    seconds: float
    selectivity: float


def _build_measure_columns(words: Column) -> dict[str, Column]:
    return {
        name: fn(text_or_empty(), words).cast("bigint") for name, fn in MEASURES.items()
    }


def _with_measures(
    report: Sequence[str], body: Callable[[Mapping[str, Column]], Column]
) -> Column:
    """Apply ``body`` to the measures, computing those in ``report`` once and the rest per use."""

    def bind_measures(words: Column) -> Column:
        lazy = _build_measure_columns(words)
        reported = struct(*(lazy[name].alias(name) for name in report))
        return let(
            reported,
            lambda values: body(lazy | {name: values[name] for name in report}),
        )

    return let(split_words(text_or_empty()), bind_measures)


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[RuleEstimate]:
    """Profile the rules on at most ``sample_documents`` documents and choose an evaluation order.

    Rules are picked greedily by rejections per second on the remaining sample, so redundant rules
    run later. Measures in ``report`` are precomputed and do not count towards a rule's cost.
    """
    # Read the clock between rules inside the task, so timings exclude scheduling overhead.
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def profile_rules(measures: Mapping[str, Column]) -> Column:
        checks = [lit(False), *(rule(measures) for rule in rules.values())]
        return array(
            *(struct(check.alias("rejects"), clock.alias("at")) for check in checks)
        )

    sample = sample_by_id_hash(select_texts(docs), sample_documents)
    profiled = sample.select(_with_measures(report, profile_rules).alias("trials"))
    times, names = col("trials.at"), list(rules)
    elapsed = array(
        *(F.sum(times[index + 1] - times[index]) for index in range(len(names)))
    )
    outcomes = profiled.groupBy("trials.rejects").agg(F.count("*"), elapsed).collect()

    n_sampled = max(sum(count for _, count, _ in outcomes), 1)
    seconds = {
        name: max(sum(nanos[index] for _, _, nanos in outcomes), 1) / 1e9 / n_sampled
        for index, name in enumerate(names)
    }
    remaining = [
        (dict(zip(names, rejects[1:])), count) for rejects, count, _ in outcomes
    ]
    cascade = []
    while names:
        n_rejected = {
            name: sum(count for failed, count in remaining if failed[name])
            for name in names
        }
        best = max(
            names, key=lambda name: (n_rejected[name] / seconds[name], -seconds[name])
        )
        n_remaining = max(sum(count for _, count in remaining), 1)
        cascade.append(
            RuleEstimate(best, seconds[best], n_rejected[best] / n_remaining)
        )
        remaining = [(failed, count) for failed, count in remaining if not failed[best]]
        names.remove(best)
    log.info("Quality rules, in the order in which they are tried: %s", cascade)
    return cascade


def first_rejection(
    cascade: Sequence[RuleEstimate],
    rules: Mapping[str, Rule],
    measures: Mapping[str, Column],
) -> Column:
    """Return the name of the first rejecting rule, or null. Later rules are not evaluated."""
    rejections = (when(rules[step.rule](measures), step.rule) for step in cascade)
    return coalesce(*rejections, lit(None).cast("string"))


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, the ``MEASURES`` listed in ``report`` and ``rejected_by`` for each row.

    ``rejected_by`` is the name of a failed rule, or null. The sample never affects whether a
    document is rejected, only which rule is reported when several fail. A null or empty text has 0
    for every measure and is too short. Rows with a null or duplicate id are evaluated normally.
    Other input columns are dropped.
    """
    cascade = plan_cascade(docs, rules, report, sample_documents)

    def build_outcome(measures: Mapping[str, Column]) -> Column:
        rejected_by = first_rejection(cascade, rules, measures).alias("rejected_by")
        return struct(*(measures[name].alias(name) for name in report), rejected_by)

    assessed = select_texts(docs).select(
        "doc_id", _with_measures(report, build_outcome).alias("outcome")
    )
    return assessed.select("doc_id", "outcome.*")


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` would not reject, with all their columns."""
    cascade = plan_cascade(docs, rules, sample_documents=sample_documents)
    rejected_by = _with_measures(
        (), lambda measures: first_rejection(cascade, rules, measures)
    )
    return docs.filter(rejected_by.isNull())
