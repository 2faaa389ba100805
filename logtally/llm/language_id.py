"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample. Encoding a
phrase costs about log2(sample length) bits, so the phrase count estimates the text's cross-entropy.
The predicted language is the one with the lowest phrase count, weighted by that cost.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import normalize_chars, sizes_to_offsets, concat_ranges
from logtally.llm.frames import annotate, sanitize_text

UNDETERMINED = "und"

_SCHEMA = "lang_pred string, score double, bits_per_char double"
_LETTER_PATTERN = r"\p{L}"
_LETTERS_AND_MARKS = "LM"
# Parsing is vectorized over chunks of this many characters; each chunk starts a new phrase.
_CHUNK_CHARS = 512
_SLICE_BYTES = 2 << 20
# Automaton symbols. In larger alphabets, letters share symbols to bound the transition table size.
_PADDING = 0
_UNSEEN = 1
_FIRST_LETTER = 2
_LETTERS = 94


class SuffixAutomaton(NamedTuple):
    """The suffix automaton of a sample. Paths from state 0 correspond to the sample's substrings.

    Attributes:
        alphabet: The sample's code points, most frequent first.
        edges: Transitions, as rows of (state, symbol, next state).
        phrase_bits: The cost of encoding one phrase, in bits.
    """

    alphabet: np.ndarray
    edges: np.ndarray
    phrase_bits: float


def train_language_models(
    labelled_docs: DataFrame,
    max_excerpts: int = 256,
    excerpt_chars: int = 256,
    max_languages: int = 256,
) -> dict[str, SuffixAutomaton]:
    """Build an automaton per ``lang`` from a bounded, deterministic sample of ``text``.

    Rows with a null language or no letters are ignored. Duplicate texts count once.

    Args:
        labelled_docs: Training rows with ``text`` and ``lang``.
        max_excerpts: Maximum number of texts sampled per language.
        excerpt_chars: Maximum characters taken from each text, at an offset derived from its hash.
        max_languages: With the two limits above, bounds the model size sent to every executor.

    Raises:
        ValueError: There are more than ``max_languages`` languages.
    """
    text_hash = F.xxhash64("text")
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    excerpt = F.substring("text", start, excerpt_chars)
    sample = (
        labelled_docs.select("lang", sanitize_text())
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .groupBy("lang", F.pmod("draw", F.lit(max_excerpts)))
        .agg(F.min_by("excerpt", "draw").alias("excerpt"))
    )
    excerpts_by_lang = defaultdict(list)
    for row in sample.take(max_languages * max_excerpts + 1):
        excerpts_by_lang[row.lang].append(row.excerpt)
    if len(excerpts_by_lang) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    return {
        lang: build_automaton(" ".join(sorted(excerpts_by_lang[lang])))
        for lang in excerpts_by_lang
    }


def identify_languages(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Predict each document's language from its full text, in one pass without a shuffle.

    Matching is case-insensitive, and non-letters act as word separators. Ties are broken
    alphabetically by language. A text that is null or has no letters gets ``und`` with a score of
    0, as does every text if ``automata`` is empty. Duplicate rows get the same prediction.

    Returns:
        ``docs`` with ``lang_pred``; its ``score``, which grows from 1 / languages towards 1 with
        the top language's margin; and its cross-entropy as ``bits_per_char``, null for ``und``.
    """
    return annotate(docs, _SCHEMA, lambda: partial(_predict, automata), _SLICE_BYTES)


def build_automaton(sample: str) -> SuffixAutomaton:
    """Build a suffix automaton for ``sample`` with the online algorithm of Blumer et al. (1985)."""
    code_points = normalize_chars(pa.array([sample]), _LETTERS_AND_MARKS).points
    letters, counts = np.unique(code_points, return_counts=True)
    alphabet = letters[np.argsort(-counts, kind="stable")]

    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in _encode_symbols(alphabet, code_points).tolist():
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]

    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return SuffixAutomaton(
        alphabet,
        np.array(edges, np.int32).reshape(-1, 3),
        math.log2(len(code_points) + 2),
    )


def count_phrases(
    texts: pa.Array, automata: list[SuffixAutomaton]
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase counts per text (row) and automaton (column), and normalized text lengths."""
    code_points, text_indices, _ = normalize_chars(texts, _LETTERS_AND_MARKS)
    lengths = np.bincount(text_indices, minlength=len(texts))
    chunk_offsets = sizes_to_offsets(-(-lengths // _CHUNK_CHARS))
    padded_chars = np.zeros(chunk_offsets[-1] * _CHUNK_CHARS, dtype=np.uint32)
    padded_chars[concat_ranges(chunk_offsets[:-1] * _CHUNK_CHARS, lengths)] = (
        code_points
    )
    chars_by_position = np.ascontiguousarray(padded_chars.reshape(-1, _CHUNK_CHARS).T)

    phrase_counts = np.zeros((len(texts), len(automata)), dtype=np.int64)
    for column, automaton in enumerate(automata):
        table = _build_transition_table(automaton)
        states = np.zeros(chars_by_position.shape[1], dtype=np.int32)
        phrases_per_chunk = np.zeros_like(states)
        for symbols in _encode_symbols(automaton.alphabet, chars_by_position):
            states = table.take(states + symbols)
            phrases_per_chunk += states < 0
        phrase_counts[:, column] = np.diff(
            sizes_to_offsets(phrases_per_chunk)[chunk_offsets]
        )
    return phrase_counts, lengths


def _encode_symbols(alphabet: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    table = np.full(
        max(alphabet.max(initial=0), code_points.max(initial=0)) + 1, _UNSEEN, np.uint8
    )
    table[alphabet] = _FIRST_LETTER + np.arange(len(alphabet)) % _LETTERS
    table[0] = _PADDING
    return table.take(code_points)


def _build_transition_table(automaton: SuffixAutomaton) -> np.ndarray:
    """Build a flat table that maps a state's offset plus a symbol to the next state's offset.

    If the automaton has no transition, the phrase ends and the symbol starts a new one from state
    0. A transition that starts a phrase is stored as the equivalent negative index.
    """
    sources, symbols, targets = automaton.edges.T
    num_symbols = _FIRST_LETTER + min(len(automaton.alphabet), _LETTERS)
    table = np.zeros((targets.max(initial=0) + 1, num_symbols), dtype=np.int32)
    non_root_mask = sources > 0
    table[0, symbols[~non_root_mask]] = targets[~non_root_mask] * num_symbols
    table[:] = table[0] - table.size
    table[sources[non_root_mask], symbols[non_root_mask]] = (
        targets[non_root_mask] * num_symbols
    )
    table[:, _PADDING] = 0
    return table.ravel()


def _predict(
    automata: Mapping[str, SuffixAutomaton], texts: pa.Array
) -> dict[str, np.ndarray]:
    languages = sorted(automata)
    predictions = {
        "lang_pred": np.full(len(texts), UNDETERMINED, dtype=object),
        "score": np.zeros(len(texts)),
        "bits_per_char": np.full(len(texts), None),
    }
    has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    if languages:
        phrase_counts, lengths = count_phrases(
            texts.filter(has_letters), [automata[lang] for lang in languages]
        )
        bits = phrase_counts * [automata[lang].phrase_bits for lang in languages]
        min_bits = bits.min(axis=1, keepdims=True)
        row_mask = has_letters.to_numpy(zero_copy_only=False)
        predictions["lang_pred"][row_mask] = np.array(languages, dtype=object)[
            bits.argmin(axis=1)
        ]
        # Random variation between two parses grows with the square root of their length.
        predictions["score"][row_mask] = 1 / np.exp2(
            (min_bits - bits) / np.sqrt(min_bits)
        ).sum(axis=1)
        predictions["bits_per_char"][row_mask] = min_bits[:, 0] / np.maximum(lengths, 1)
    return predictions
