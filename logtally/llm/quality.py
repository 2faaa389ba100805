"""Line-level quality rules: remove failing lines, then reject texts with too much removed."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import sizes_to_offsets, split_words
from logtally.llm.frames import annotate, apply_text_filter

RULES = ("navigation", "boilerplate", "punctuation")

_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, n_navigation_lines bigint, "
    "n_boilerplate_lines bigint, n_punctuation_lines bigint, lost_chars bigint, clean_text string"
)
_REPEAT_WINDOW_WORDS = 3

# Patterns are in RE2 syntax.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*[\x20\x09-\x0D]*$"""
# Matches a line through its last complete sentence. Some scripts put no space after a sentence.
_COMPLETE_SENTENCES_PATTERN = r"""^.*(?:[.!?…؟।]["'”’»)\]]*\s|[。！？])"""
_REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
_MENU_SEPARATOR_PATTERN = r"\||\s[>›·•→/]\s"
# Lines that consist only of a site navigation control.
_NAVIGATION_PATTERN = (
    r"(?i)^\PL*(?:home|menu|search|share|next|previous|(?:log|sign) ?(?:in|out|up)|read more"
    r"|back to top|skip to (?:main )?content|page \d+ of \d+)\PL*$"
)
# Phrases found in legal notices, consent banners and placeholder text.
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|copyright (?:©|\(c\)|\d{4})|© ?\d{4}|licen[sc]ed under"
    r"|general public license|spdx-license-identifier|privacy policy|cookie policy|uses? cookies"
    r"|terms of (?:use|service)|enable javascript|subscribe to our newsletter|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``apply_quality_rules``.

    Attributes:
        min_words: Texts with fewer words are rejected.
        max_repeat_percent: Maximum percentage of a text's words that are in repeated trigrams.
        max_lost_percent: Maximum percentage of a text's word characters removed by line rules.
        max_marks_per_word: Maximum number of symbols and runs like ``!!`` per word in a line.
        max_menu_entry_words: A line with two or more separators is a menu if its entries average
            at most this many words.
        max_notice_words: Longer lines count as prose, even if they contain a boilerplate phrase.
        min_paragraph_chars: A line with at least this many characters in complete sentences is a
            paragraph, and may end in a fragment that is shorter than those sentences combined.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    max_marks_per_word: float = 0.5
    max_menu_entry_words: int = 4
    max_notice_words: int = 40
    min_paragraph_chars: int = 100


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each text line by line and evaluate its quality, in one pass without a shuffle.

    Lines end at ``\\n``, and words are separated by ASCII whitespace. A non-blank line is
    removed by the first rule that it fails:

    - *navigation*: it is a menu, a breadcrumb trail or a standalone control such as "Read more";
    - *boilerplate*: it is a short notice, or duplicates an earlier line of the same text;
    - *punctuation*: it has too many symbols, or it lacks terminal punctuation and is not a
      paragraph made mostly of complete sentences.

    A null, empty or blank text has counts of zero and is rejected; a null text stays null.
    Duplicate rows get the same result.

    Returns:
        ``docs`` with added columns. For the original text: ``n_words``, ``word_chars``,
        ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, and ``base_failed`` if it is too short
        or too repetitive. From cleaning: ``clean_text``, ``n_<rule>_lines`` and ``lost_chars``,
        the number of ``word_chars`` removed. ``kept`` is true if the text passes.
    """
    return annotate(docs, _SCHEMA, lambda: partial(_evaluate_quality, rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass ``apply_quality_rules``, with the input columns and cleaned text."""

    def clean_and_filter(texts: DataFrame) -> DataFrame:
        passing_docs = apply_quality_rules(texts, rules).filter("kept")
        return passing_docs.withColumn("text", F.col("clean_text"))

    return apply_text_filter(docs, clean_and_filter)


def _evaluate_quality(
    rules: QualityRules, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    words = split_words(lines)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    n_words = np.bincount(words.owners, minlength=len(lines))
    word_chars = np.bincount(words.owners, word_lengths, len(lines))
    n_repeat_words = np.bincount(
        words.owners,
        _flag_repeated_ngram_words(text_indices[words.owners], words.ids),
        len(lines),
    )
    n_symbols = _count_matches(lines, _SYMBOL_PATTERN)
    is_duplicate = _flag_duplicate_lines(text_indices, lines) & (n_words > 0)
    metrics = {
        "n_words": sum_per_text(n_words),
        "word_chars": sum_per_text(word_chars),
        "n_symbols": sum_per_text(n_symbols),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": sum_per_text(n_repeat_words),
    }

    keep_mask = np.ones(len(lines), dtype=bool)
    for rule, fails_rule in zip(
        RULES, _find_rule_failures(rules, lines, n_words, n_symbols, is_duplicate)
    ):
        is_removed = keep_mask & fails_rule & (n_words > 0)
        metrics[f"n_{rule}_lines"] = sum_per_text(is_removed)
        keep_mask &= ~is_removed
    clean_lines = pa.ListArray.from_arrays(
        sizes_to_offsets(sum_per_text(keep_mask)),
        lines.filter(keep_mask),
        mask=texts.is_null(),
    )

    lost_chars = sum_per_text(word_chars * ~keep_mask)
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
    return metrics | {
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * lost_chars <= rules.max_lost_percent * metrics["word_chars"]),
        "lost_chars": lost_chars,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def _find_rule_failures(
    rules: QualityRules,
    lines: pa.Array,
    n_words: np.ndarray,
    n_symbols: np.ndarray,
    is_duplicate: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return a boolean mask of failing lines for each rule in ``RULES``."""
    n_separators = _count_matches(lines, _MENU_SEPARATOR_PATTERN)
    has_short_entries = n_words - n_separators <= rules.max_menu_entry_words * (
        n_separators + 1
    )
    is_noisy = (
        n_symbols + _count_matches(lines, _REPEATED_PUNCTUATION_PATTERN)
        > rules.max_marks_per_word * n_words
    )
    return (
        (n_separators >= 2) & has_short_entries | _matches(lines, _NAVIGATION_PATTERN),
        is_duplicate
        | _matches(lines, _BOILERPLATE_PATTERN) & (n_words <= rules.max_notice_words),
        is_noisy | _is_incomplete_line(rules, lines),
    )


def _is_incomplete_line(rules: QualityRules, lines: pa.Array) -> np.ndarray:
    """Flag lines that end mid-sentence and have too little text in complete sentences."""
    is_incomplete = ~_matches(lines, _SENTENCE_END_PATTERN)
    unterminated_lines = lines.filter(is_incomplete)
    fragments = pc.replace_substring_regex(
        unterminated_lines, _COMPLETE_SENTENCES_PATTERN, ""
    )
    fragment_chars = pc.utf8_length(fragments).to_numpy()
    sentence_chars = pc.utf8_length(unterminated_lines).to_numpy() - fragment_chars
    is_incomplete[is_incomplete] = (sentence_chars < rules.min_paragraph_chars) | (
        sentence_chars <= fragment_chars
    )
    return is_incomplete


def _count_matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _flag_duplicate_lines(text_indices: np.ndarray, lines: pa.Array) -> np.ndarray:
    """Flag lines that duplicate an earlier line of the same text."""
    line_ids = _factorize_pairs(
        text_indices, lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), dtype=bool)
    is_duplicate[np.unique(line_ids, return_index=True)[1]] = False
    return is_duplicate


def _flag_repeated_ngram_words(
    text_indices: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Flag words covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(
        text_indices[: 1 - _REPEAT_WINDOW_WORDS]
        == text_indices[_REPEAT_WINDOW_WORDS - 1 :]
    )
    ngram_ids = text_indices[starts]
    for offset in range(_REPEAT_WINDOW_WORDS):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_ids), dtype=bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW_WORDS)] = True
    return is_covered


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct pair of 32-bit values as a dense integer id."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
