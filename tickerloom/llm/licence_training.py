"""Generate labelled examples from licence phrases and fit logistic regression models to them.

The training set has a few thousand examples regardless of corpus size, because the corpus only
contributes a sample of its paragraphs.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from tickerloom.llm import licence_texts as texts

Templates = Mapping[str, Sequence[str]]

WORD_BREAK_PATTERN = "[^a-z0-9À-ɏ]+"
# Placeholder for an out-of-vocabulary word, such as the name of an unsupported licence.
UNLISTED = "unlisted"
NOTICE_VARIANTS, N_COMBINED = 16, 1500
# Minimum length at which a notice is still recognisable after some words are dropped.
LONG_NOTICE_WORDS = 15
HOLDOUT_MODULUS = 4
STEPS, LEARNING_RATE, PENALTY = 150, 0.3, 3e-6
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


class LicencePhrases(NamedTuple):
    """Licence names, ambiguous short names and notice sentences, each keyed by family."""

    names: Templates = texts.NAMES
    short_names: Templates = texts.SHORT_NAMES
    notices: Templates = texts.NOTICES

    @property
    def families(self) -> list[str]:
        return sorted({family for templates in self for family in templates})

    def full_names(self, family: str) -> list[str]:
        expansions = product(texts.NAME_TEMPLATES, self.short_names.get(family, ()))
        return [
            *self.names.get(family, ()),
            *(template % name for template, name in expansions),
        ]


class Example(NamedTuple):
    """N-grams labelled with licence families. `wording` is the group ID for the holdout split."""

    grams: frozenset[str]
    families: frozenset[str]
    wording: int


def split(text: str) -> list[str]:
    return [word for word in re.split(WORD_BREAK_PATTERN, text.lower()) if word]


def word_bigrams(words: Sequence[str]) -> set[str]:
    return set(map(" ".join, pairwise(words)))


def generate_examples(phrases: LicencePhrases) -> list[Example]:
    """Generate synthetic training examples from licence phrases.

    Covers bare names, citations, negated citations, non-licence uses of short names, notices and
    combinations of examples.
    """
    rng, wording_ids = random.Random(0), {}

    def make_example(wording: str, words: list[str], *families: str) -> Example:
        ngrams = (
            ngram for ngram in {*words, *word_bigrams(words)} if UNLISTED not in ngram
        )
        wording_id = wording_ids.setdefault(wording, len(wording_ids))
        return Example(frozenset(ngrams), frozenset(families), wording_id)

    def render_citation(citation: str, name: str, negation: str = "") -> list[str]:
        return split(f"{rng.choice(texts.SUBJECTS)} {negation} {citation % name}")

    unlisted_names = [
        f"{UNLISTED} {suffix}"
        for suffix in ("", "License", "Licence", "Public License")
    ]
    examples = [make_example("", split(name)) for name in unlisted_names]
    examples += [
        make_example(c, render_citation(c, name))
        for c, name in product(texts.CITATIONS, unlisted_names * 4)
    ]
    family_pools, non_licence_examples = [], []
    for family in phrases.families:
        names, short_names = phrases.full_names(family), phrases.short_names.get(
            family, ()
        )
        positives = [make_example("", split(name), family) for name in names * 3]
        for citation, name in product(texts.CITATIONS, [*names, *short_names]):
            if name in names or f"{texts.SHORT_NAME_PREFIX} %s" in citation:
                positives.append(
                    make_example(citation, render_citation(citation, name), family)
                )
                negated_words = render_citation(
                    citation, name, rng.choice(texts.NEGATIONS)
                )
                examples.append(make_example(citation, negated_words))
        for notice in phrases.notices.get(family, ()):
            variants = _augment_notice(split(notice), set(split(" ".join(names))), rng)
            positives += [make_example("", words, family) for words in variants]
        family_pools.append(positives)
        for template, name in product(texts.NON_LICENCE_TEMPLATES, short_names):
            non_licence_examples.append(make_example(template, split(template % name)))

    # Sample families uniformly, since those with few phrases co-occur with others just as often.
    pools = [
        *family_pools,
        *[non_licence_examples]
        * (len(family_pools) // 3 if non_licence_examples else 0),
    ]
    for _ in range(N_COMBINED):
        sampled_pools = rng.choices(pools, k=rng.randint(2, 3))
        ngrams, families, group_ids = zip(*map(rng.choice, sampled_pools))
        group_id = max(group_ids, key=_is_held_out)
        examples.append(
            Example(frozenset.union(*ngrams), frozenset.union(*families), group_id)
        )
    return sum(family_pools, examples + non_licence_examples * 2)


def add_prose_context(
    base_examples: list[Example], prose: list[frozenset[str]]
) -> list[Example]:
    """Add a random paragraph's n-grams to every second example and append `prose` as `unknown`."""
    rng = random.Random(0)
    examples = list(base_examples)
    for i in range(0, len(examples), 2) if prose else ():
        examples[i] = examples[i]._replace(grams=examples[i].grams | rng.choice(prose))
    return examples + [
        Example(ngrams, frozenset(), i) for i, ngrams in enumerate(prose)
    ]


def fit(
    examples: list[Example], vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the classifier and return its weights (n-grams by classes) and biases.

    The first class is `unknown`, followed by the families. An initial fit holds out whole `wording`
    groups. The temperature and `unknown` logit shift that minimise the holdout log loss are then
    used to calibrate the final fit on all examples.
    """
    ngram_index = {ngram: i for i, ngram in enumerate(vocabulary)}
    families = _families(examples)
    features = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
    for row, example in zip(features, examples):
        row[[-1, *(ngram_index[ngram] for ngram in example.grams)]] = 1
    labels = np.array(
        [[not e.families, *(f in e.families for f in families)] for e in examples]
    )
    is_holdout = np.array([_is_held_out(example.wording) for example in examples])
    logits = features[is_holdout] @ _fit_logistic_regression(
        features[~is_holdout], labels[~is_holdout, :1]
    )

    def log_loss(temperature: float, shift: float) -> float:
        signs = np.where(labels[is_holdout, :1], -1, 1)
        return np.logaddexp(0, signs * (logits + shift) / temperature).mean()

    temperature, shift = min(
        product(TEMPERATURES, UNKNOWN_SHIFTS), key=lambda params: log_loss(*params)
    )
    weights = _fit_logistic_regression(features, labels).astype(float)
    weights[-1, 0] += shift
    return weights[:-1] / temperature, weights[-1] / temperature


def _augment_notice(
    words: list[str], name_words: set[str], rng: random.Random
) -> Iterator[list[str]]:
    """Yield notice variants using word dropout and truncation, always keeping the licence name.

    Notices shorter than `LONG_NOTICE_WORDS` are yielded unchanged.
    """
    for variant in range(NOTICE_VARIANTS):
        end = len(words) if variant % 2 else rng.randint(len(words) // 2, len(words))
        augmented = [
            w
            for i, w in enumerate(words)
            if w in name_words or i < end and rng.random() > 0.1
        ]
        yield augmented if len(words) >= LONG_NOTICE_WORDS else words


def _families(examples: list[Example]) -> list[str]:
    return sorted({family for example in examples for family in example.families})


def _is_held_out(wording: int) -> bool:
    return wording % HOLDOUT_MODULUS == 1


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression to each column of `labels` using Adam."""
    weights, first_moment, second_moment = np.zeros(
        (3, features.shape[1], labels.shape[1]), np.float32
    )
    for step in range(1, STEPS + 1):
        errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
        gradient = features.T @ errors / len(features)
        gradient[:-1] += PENALTY * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights -= LEARNING_RATE * (1 - step / STEPS) * direction
    return weights
