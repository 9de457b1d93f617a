"""Dense features for abusive text classification."""

from __future__ import annotations

import string
from collections.abc import Collection
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from intentscope.llm.batches import dictionary_encode_words

# Common abusive terms in English. Terms in other languages are learned from labels.
LEXICONS = {
    "insult": """clown coward cretin degenerate disgusting dumb fool freak idiot idiotic
        imbecile jerk loser moron moronic pathetic scum scumbag stupid trash ugly vermin
        worthless""".split(),
    "profanity": """arsehole asshole bastard bitch bullshit crap cunt dickhead fuck fucker fucking
        motherfucker prick shit shitty slut wanker whore""".split(),
    "threat": "behead exterminate kill lynch murder rape slaughter stab strangle torture".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    """you your yours yourself you're u ur du dich dir dein deine euch tu toi vous votre
    tú usted ustedes vosotros""".split()
)
# Leetspeak digits and symbols, and the letters they map to.
LEETSPEAK_TRANSLATION = ("013457@$!", "oieastasi")

FEATURES = (
    "abuse_density",
    "abuse_density_floor",
    "abuse_variety",
    *(f"{name}_density" for name in LEXICONS),
    "learned_density",
    "second_person_density",
    "second_person_proximity",
    "addressed_abuse_density",
    "capitals_rate",
    "exclamation_rate",
    "symbol_rate",
    "obfuscation_rate",
    "obfuscated_abuse_density",
)

_STRIP_PUNCTUATION = string.punctuation + "¡¿«»‘’“”…"
# Matches character substitutions within a word, or single letters separated by punctuation.
_OBFUSCATED_PATTERN = r"\pL[013457@$!*]+\pL|^[@$]\pL\pL|^\pL(?:[._*-]\pL){2,}"
_ELONGATED_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_PROXIMITY_WINDOW_WORDS = 5
_STEMS_PER_PATTERN = 1_000


def normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(vocabulary), _STRIP_PUNCTUATION)


def extract_abuse_features(texts: pa.Array, stems: Collection[str]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text.

    Words starting with any of ``stems`` also count as abusive.
    """
    vocabulary, word_ids, offsets = dictionary_encode_words(texts)
    masks = _categorize_words(vocabulary, stems)
    word_counts = np.maximum(np.diff(offsets), 1)

    def find_positions(mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(mask.take(word_ids))

    def get_text_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(offsets, positions, "right") - 1

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    def compute_rate(mask: np.ndarray) -> np.ndarray:
        return count_per_text(find_positions(mask)) / word_counts

    abuse_positions = find_positions(masks["abuse"])
    pronoun_positions = find_positions(masks["second_person"])
    padded_positions = np.r_[-1, pronoun_positions, len(word_ids)]
    next_indices = np.searchsorted(pronoun_positions, abuse_positions) + 1
    nearest_pronouns = np.stack(
        [padded_positions[next_indices - 1], padded_positions[next_indices]]
    )
    distances = np.where(
        get_text_indices(nearest_pronouns) == get_text_indices(abuse_positions),
        np.abs(nearest_pronouns - abuse_positions),
        np.inf,
    ).min(0)
    proximity = np.zeros(len(texts))
    np.maximum.at(
        proximity, get_text_indices(abuse_positions), 1 / np.maximum(distances, 1)
    )
    first_occurrences = np.unique(
        get_text_indices(abuse_positions) * len(vocabulary) + word_ids[abuse_positions],
        return_index=True,
    )[1]

    features = {
        **{
            f"{name}_density": compute_rate(masks[name])
            for name in ("abuse", "learned", *LEXICONS)
        },
        # Density minus its standard error: a single match in a short text is weak evidence.
        "abuse_density_floor": (
            count_per_text(abuse_positions) - np.sqrt(count_per_text(abuse_positions))
        )
        / word_counts,
        "abuse_variety": count_per_text(np.sort(abuse_positions[first_occurrences])),
        "second_person_density": count_per_text(pronoun_positions) / word_counts,
        "second_person_proximity": proximity,
        "addressed_abuse_density": count_per_text(
            abuse_positions[distances <= _PROXIMITY_WINDOW_WORDS]
        )
        / word_counts,
        **{
            f"{name}_rate": compute_rate(masks[name])
            for name in ("capitals", "exclamation", "symbol")
        },
        "obfuscation_rate": compute_rate(masks["obfuscated"]),
        "obfuscated_abuse_density": compute_rate(masks["obfuscated"] & masks["abuse"]),
    }
    return np.stack([features[name] for name in FEATURES], 1)


def _categorize_words(
    vocabulary: pa.Array, stems: Collection[str]
) -> dict[str, np.ndarray]:
    normalized = normalize_words(vocabulary)
    arrow_masks = {
        "second_person": pc.is_in(normalized, pa.array(SECOND_PERSON)),
        "capitals": pc.and_(
            pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(normalized), 1)
        ),
        "exclamation": pc.match_substring_regex(vocabulary, "[!?]"),
        "symbol": pc.match_substring_regex(vocabulary, "[#$%&*@]"),
        "obfuscated": pc.match_substring_regex(
            vocabulary, f"(?i){_OBFUSCATED_PATTERN}|{_ELONGATED_PATTERN}"
        ),
    }
    masks = {
        name: mask.to_numpy(zero_copy_only=False) for name, mask in arrow_masks.items()
    }
    obfuscated_ids = np.flatnonzero(masks["obfuscated"])
    deobfuscated = [
        _deobfuscate_word(word) for word in vocabulary.take(obfuscated_ids).to_pylist()
    ]
    for name, lexicon in LEXICONS.items():
        forms = [*lexicon, *(f"{word}s" for word in lexicon)]
        canonical_forms = set(map(_deobfuscate_word, forms))
        censored_forms = {
            regex.sub("[aeiou]", "*", form, count=1) for form in canonical_forms
        }
        masks[name] = pc.is_in(normalized, pa.array(forms)).to_numpy(
            zero_copy_only=False
        )
        masks[name][obfuscated_ids] = [
            word in canonical_forms or word in censored_forms for word in deobfuscated
        ]
    masks["learned"] = np.zeros(len(normalized), bool)
    for stem_batch in batched(stems, _STEMS_PER_PATTERN):
        has_prefix = pc.match_substring_regex(
            normalized, f"^(?:{'|'.join(stem_batch)})"
        )
        masks["learned"] |= has_prefix.to_numpy(zero_copy_only=False)
    masks["abuse"] = reduce(
        np.logical_or, (masks[name] for name in ("learned", *LEXICONS))
    )
    return masks


def _deobfuscate_word(word: str) -> str:
    """Normalize a word by decoding leetspeak, removing separators and collapsing repeats."""
    normalized = (
        word.lower()
        .rstrip(_STRIP_PUNCTUATION)
        .translate(str.maketrans(*LEETSPEAK_TRANSLATION, "._-"))
    )
    return regex.sub(r"(.)\1+", r"\1", normalized.lstrip(_STRIP_PUNCTUATION))
