"""Text metrics computed over the full text with built-in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tastegrid.llm.documents import WORD_PATTERN

# Characters typical of markup, tables and spam.
SYMBOL_PATTERN = "[#*$%&|<>]"
# Words per phrase when counting repeats, and the maximum length of a short word in bytes.
PHRASE_WORDS, SHORT_WORD = 3, 3


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark would otherwise re-evaluate it for every element when it is referenced inside a lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return _bind_once(values, lambda bound: size(bound) - size(array_distinct(bound)))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose key occurs more than once. Entries must sort by that key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return _bind_once(sort_array(entries), keep_duplicates)


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by phrases that occur more than once.

    Phrases are first sorted as integers, with a hash in the high bits and the position in the low
    bits, so only the few with matching hashes need a string comparison.
    """

    def get_phrase(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(PHRASE_WORDS)]

    def to_phrase_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_phrase(start)).alias("phrase"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - PHRASE_WORDS + 1, lit(0)))
    hashed = transform(
        start_words, lambda _, i: shiftleft(xxhash64(*get_phrase(i)), 31) + i
    )
    candidates = _filter_duplicate_keys(hashed, lambda entry: shiftright(entry, 31))
    repeated = _filter_duplicate_keys(
        transform(candidates, to_phrase_struct), lambda entry: entry["phrase"]
    )
    positions = transform(
        repeated["start"], lambda i: sequence(i, i + PHRASE_WORDS - 1)
    )
    return size(array_distinct(flatten(positions)))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the following counts for a non-null text.

    - ``n_words``, ``word_chars``: words, and the code points they contain.
    - ``n_symbols``: characters matching :data:`SYMBOL_PATTERN`.
    - ``n_lines``, ``n_dup_lines``: lines containing a word, and those that duplicate an earlier one.
    - ``n_repeat_words``: words inside three-word phrases that occur at least twice.
    - ``n_distinct_words``: distinct words.
    - ``n_short_words``: words of up to three bytes that start with a letter or a non-ASCII
      character. In prose, these are mostly function words.
    - ``n_marks``: characters in words that are neither letters nor digits.
    - ``n_capitals``, ``n_exclamations``: uppercase letters and exclamation marks.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def is_short(word: Column) -> Column:
        starts_with_letter = (
            word.between("A", "Z~") | word.between("a", "z~") | (word >= "\x80")
        )
        return (octet_length(word) <= SHORT_WORD) & starts_with_letter

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(SYMBOL_PATTERN),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _words_in_repeated_phrases(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_short_words": size(F.filter(words, is_short)),
            "n_marks": count_matches(r"[^a-z\s\p{L}\p{M}\p{N}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": count_matches("!"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)
