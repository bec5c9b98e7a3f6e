"""Toxicity lexicons: short built-in word lists and a lexicon learned from labelled texts.

The learned lexicon contains whole words and prefixes (stems), so it covers languages, slang and
inflections that fixed lists miss.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import bounded_slices, lengths_to_run_ids
from millrace.llm.texts import TextBatch

# Common abusive English words, by category.
INSULTS = """
    clown clowns coward creep cretin degenerate disgusting dumb dumbass fool fools freak halfwit
    idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag
    stupid trash ugly vermin vile worthless
""".split()
PROFANITY = """
    arse ass asshole bastard bitch bullshit crap damn dickhead fuck fucked fucker fucking piss
    prick shit shitty wanker
""".split()
THREATS = "choke destroy die hang hurt kill murder punch shoot stab strangle".split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = """
    you you're your yours yourself yourselves u ur
    tu toi ton vous votre
    du dich dir dein deine euch
    tú usted ustedes vosotros
""".split()

# Characters substituted for letters to evade filters.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))

# Prefix lengths considered when learning stems.
STEM_LENGTHS = range(3, 9)

MAX_TERMS = 500

_SEPARATORS = bytes(range(ord(" ") + 1)) + b'"(),./:;<=>?[]{|}'
_STRIP_CHARS = "!#$%&'*+-@\\^_`~¡¿«»‘’“”…"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*#%]+\pL"

# Cap on term frequency per text; further occurrences add no evidence.
_MAX_TERM_FREQUENCY = 3
_MIN_DOCUMENT_FREQUENCY = 2
_MIN_PRECISION = 0.5
_MIN_GAIN = 9.0

_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a text batch: ``codes[i]`` is the vocabulary index of word ``i``."""

    codes: np.ndarray
    offsets: np.ndarray
    plain: pa.Array
    shouted: np.ndarray
    disguised: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        """Tokenize and encode texts. ``plain`` is lowercased, punctuation-trimmed and deobfuscated."""
        words = texts.words(_SEPARATORS)
        codes, vocabulary = words.encoded()
        vocabulary = pc.utf8_trim(vocabulary.cast(pa.large_string()), _STRIP_CHARS)
        is_all_caps = pc.and_(
            pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 1)
        )
        is_obfuscated = pc.match_substring_regex(vocabulary, _OBFUSCATION_PATTERN)
        normalized = pc.utf8_lower(vocabulary)
        deobfuscated = normalized.filter(is_obfuscated)
        for leet_char, letter in LEETSPEAK_MAP.items():
            deobfuscated = pc.replace_substring(deobfuscated, leet_char, letter)
        normalized = pc.replace_with_mask(normalized, is_obfuscated, deobfuscated)
        return cls(
            codes,
            words.offsets,
            normalized,
            np.asarray(is_all_caps),
            np.asarray(is_obfuscated),
        )

    def count(self, vocabulary_mask: np.ndarray) -> np.ndarray:
        """Count the words in each text that are selected by ``vocabulary_mask``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(vocabulary_mask[self.codes]), self.offsets)
        )


@dataclass(frozen=True)
class Lexicon:
    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()

    def holds(self, tokens: pa.Array) -> np.ndarray:
        """Return a mask of the tokens that equal a lexicon word or start with a lexicon stem."""
        words, stems = (
            pa.array(terms, tokens.type) for terms in (self.words, self.stems)
        )
        is_match = np.asarray(pc.is_in(tokens, words))
        for length in set(map(len, self.stems)):
            is_match = is_match | np.asarray(
                pc.is_in(_extract_prefixes(tokens, length), stems)
            )
        return is_match


class _Term(NamedTuple):
    spelling: str
    is_stem: bool

    def overlaps(self, other: Self) -> bool:
        return self._covers(other) or other._covers(self)

    def _covers(self, other: Self) -> bool:
        return (
            other.spelling.startswith(self.spelling) if self.is_stem else self == other
        )


class LexiconLearner:
    """Learns lexicons from subsets of one sample, computing term frequencies only once.

    Vocabulary entries flagged in ``is_listed`` are already in a word list and are not learned
    again. Ties are broken in favour of the most specific term.
    """

    def __init__(
        self,
        words: EncodedWords,
        is_listed: np.ndarray,
        is_toxic: np.ndarray,
        weights: np.ndarray,
    ):
        self._toxic, self._weights = is_toxic, weights
        self._terms: list[_Term] = []
        unlisted_words = replace(words, plain=pc.if_else(is_listed, None, words.plain))
        freq_tables = [
            self._count(unlisted_words, length)
            for length in (None, *reversed(STEM_LENGTHS))
        ]
        self._term, self._text, self._uses = map(np.concatenate, zip(*freq_tables))
        self._sizes = np.diff(words.offsets)
        self._listed_hits = words.count(is_listed)

    def learn(self, train_mask: np.ndarray) -> Lexicon:
        """Greedily select the terms that best cover the toxic texts not yet covered.

        Only texts selected by ``train_mask`` are used. Each hit halves a toxic text's residual
        weight, which prevents selecting the other rare words of a heavily duplicated text.
        """
        candidates, term_ids, text_ids, freqs = self._precise_terms(train_mask)
        is_toxic = self._toxic[text_ids]
        weights = self._weights[text_ids]
        num_clean_words = self._sizes[train_mask & ~self._toxic].sum()
        hits, selected = self._listed_hits.copy(), []
        while candidates and len(selected) < MAX_TERMS:
            capped_freqs = np.minimum(freqs, _MAX_TERM_FREQUENCY)
            residual = np.where(train_mask & self._toxic, 0.5**hits, 0)
            base_rate = (residual @ self._sizes + 1) / (
                residual @ self._sizes + num_clean_words + 2
            )
            toxic_counts, clean_counts, precision_margin = (
                np.bincount(term_ids, capped_freqs * value)
                for value in (
                    residual[text_ids],
                    ~is_toxic,
                    weights * (is_toxic - _MIN_PRECISION),
                )
            )
            gain = _log_likelihood_ratio(toxic_counts, clean_counts, base_rate) * (
                precision_margin >= 0
            )
            if gain[best := gain.argmax()] < _MIN_GAIN:
                break
            selected.append(candidates[best])
            new_hits = np.bincount(
                text_ids[term_ids == best], freqs[term_ids == best], len(hits)
            ).astype(int)
            hits += new_hits
            # Discount overlapping terms so they are scored only on the additional words they match.
            overlaps = np.array(
                [term.overlaps(candidates[best]) for term in candidates]
            )[term_ids]
            freqs[overlaps] = np.maximum(
                freqs[overlaps] - new_hits[text_ids[overlaps]], 0
            )
        return Lexicon(
            words=tuple(spelling for spelling, is_stem in selected if not is_stem),
            stems=tuple(spelling for spelling, is_stem in selected if is_stem),
        )

    def _count(self, words: EncodedWords, stem_length: int | None) -> tuple:
        """Return (term ID, text ID, frequency) arrays for stems of one length, or whole words if None."""
        terms = (
            _extract_prefixes(words.plain, stem_length) if stem_length else words.plain
        ).dictionary_encode()
        code_to_term_id = terms.indices.fill_null(-1).to_numpy()
        term_ids, text_ids, freqs = np.hstack(
            list(_count_term_frequencies(words, code_to_term_id))
        )
        is_frequent = (
            np.bincount(term_ids, self._toxic[text_ids], len(terms.dictionary))
            >= _MIN_DOCUMENT_FREQUENCY
        )
        id_map = np.cumsum(is_frequent, dtype=np.int32) + (len(self._terms) - 1)
        keep_mask = is_frequent[term_ids]
        spellings = terms.dictionary.filter(is_frequent).to_pylist()
        self._terms += [
            _Term(spelling, is_stem=bool(stem_length)) for spelling in spellings
        ]
        freqs = np.minimum(freqs[keep_mask], np.iinfo(np.int16).max).astype(np.int16)
        return id_map[term_ids[keep_mask]], text_ids[keep_mask], freqs

    def _precise_terms(self, train_mask: np.ndarray) -> tuple:
        """Return terms with enough support and precision, and their (term ID, text ID, frequency)."""

        def sum_by_term(text_weights: np.ndarray, max_freq: int) -> np.ndarray:
            sums = np.zeros(len(self._terms), np.float32)
            freqs = np.minimum(self._uses, max_freq)
            np.add.at(
                sums, self._term, text_weights.astype(np.float32)[self._text] * freqs
            )
            return sums

        precision_margin = sum_by_term(
            train_mask * self._weights * (self._toxic - _MIN_PRECISION),
            _MAX_TERM_FREQUENCY,
        )
        is_candidate = (precision_margin >= 0) & (
            sum_by_term(train_mask & self._toxic, 1) >= _MIN_DOCUMENT_FREQUENCY
        )
        keep_mask = is_candidate[self._term] & train_mask[self._text]
        id_map = np.cumsum(is_candidate) - 1
        candidates = [self._terms[term_id] for term_id in np.flatnonzero(is_candidate)]
        return (
            candidates,
            id_map[self._term[keep_mask]],
            self._text[keep_mask],
            self._uses[keep_mask],
        )


def _count_term_frequencies(
    words: EncodedWords, code_to_term_id: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield (term ID, text ID, frequency) arrays in batches to limit the memory used by sorting."""
    word_counts = np.diff(words.offsets)
    for batch in bounded_slices(word_counts, _WORDS_PER_BATCH):
        term_ids = code_to_term_id[
            words.codes[words.offsets[batch.start] : words.offsets[batch.stop]]
        ]
        pair_keys = (
            term_ids * np.int64(len(word_counts))
            + lengths_to_run_ids(word_counts[batch])
            + batch.start
        )
        pair_keys, freqs = np.unique(pair_keys[term_ids >= 0], return_counts=True)
        yield np.array([*np.divmod(pair_keys, len(word_counts)), freqs], np.int32)


def _extract_prefixes(tokens: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each token, or null if the token is shorter."""
    is_long_enough = pc.greater_equal(pc.utf8_length(tokens), length)
    return pc.if_else(is_long_enough, pc.utf8_slice_codeunits(tokens, 0, length), None)


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the one-sided log-likelihood ratio of the observed toxic rate against ``base_rate``."""
    toxic_rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1e-9),
        base_rate,
        1 - 1e-9,
    )
    return toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
