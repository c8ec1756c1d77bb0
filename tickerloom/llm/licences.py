"""Finding licence statements with a trained paragraph classifier, in built-in expressions only.

Logistic regressions on the presence of words and word pairs give a probability for every licence
family, of which a text may state several, and one for `unknown`. A paragraph takes the highest of
each over its sentences, so that neither its length nor a denial elsewhere drowns a statement. A
predicted family is confirmed if the paragraph holds nearly all word pairs of one of that family's
templates; a template never adds a family. Scanning happens within each row and shuffles nothing.
"""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    flatten,
    get,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickerloom.functions.columns import bind, nested_literal
from tickerloom.llm import licence_training as training
from tickerloom.llm.frames import bounded_sample, text_or_empty
from tickerloom.llm.licence_texts import SHORT_NAME_PREFIX, PROPRIETARY
from tickerloom.llm.licence_training import WORD_BREAK_PATTERN, LicencePhrases
from tickerloom.runtime import repartition_if_small

UNKNOWN = "unknown"
# Paragraphs end at blank lines and at line ends that close a sentence, so wrapped ones stay whole.
PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*\n)\s*"
SENTENCE_BREAK_PATTERN = r"[.!?]\s"
CONFIRMATION_THRESHOLD = 0.8
# The most corpus paragraphs that training takes as examples of `unknown`.
SAMPLE_PARAGRAPHS = 3000
TEMPLATES_SCHEMA = "array<array<struct<pairs: array<string>, is_notice: boolean>>>"


class LicenceModel(NamedTuple):
    """`weights` has a row per n-gram of `vocabulary` and a column per class, `unknown` first.

    `templates` lists for each family the word `pairs` of its wordings, and if one `is_notice`.
    """

    families: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    biases: list[float]
    templates: list[list[dict]]

    def features(self, text: Column) -> Column:
        return _known_ngrams(text, self.vocabulary)

    def probabilities(self, text: Column) -> Column:
        vocabulary = nested_literal(self.vocabulary, "array<string>")
        weights = nested_literal(self.weights, "array<array<double>>")
        logits = aggregate(
            self.features(text),
            nested_literal(self.biases, "array<double>"),
            lambda sums, gram: zip_with(
                sums, weights[array_position(vocabulary, gram) - 1], lambda a, b: a + b
            ),
        )
        return transform(logits, lambda logit: 1 / (1 + exp(-logit)))


def train_licence_model(
    docs: DataFrame,
    wordings: LicencePhrases = LicencePhrases(),
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
) -> LicenceModel:
    """Learn the families from their `wordings`, and `unknown` also from paragraphs of `docs`.

    Those are at most `sample_paragraphs` that hold no name or notice; `docs` may be empty. The hard
    cases of `unknown` are denials, short names in other senses, and citations of other licences.
    """
    stated = training.generate_examples(wordings)
    grams = sorted({gram for example in stated for gram in example.grams})
    texts = bounded_sample(docs.select("text"), sample_paragraphs // 3, "text")
    paragraphs = texts.select(
        explode(split("text", PARAGRAPH_BREAK_PATTERN)).alias("text")
    )
    sample = paragraphs.orderBy(xxhash64("text")).limit(sample_paragraphs)
    found = sample.select(_known_ngrams(col("text"), grams)).collect()
    return fit_licence_model(wordings, [frozenset(own) for (own,) in found])


def fit_licence_model(
    wordings: LicencePhrases, paragraphs: list[frozenset[str]]
) -> LicenceModel:
    """`train_licence_model` from the known n-grams of some paragraphs."""
    templates = []
    for family in wordings.families:
        names, notices = wordings.full_names(family), wordings.notices.get(family, ())
        cited = [
            f"{SHORT_NAME_PREFIX} {short}"
            for short in wordings.short_names.get(family, ())
        ]
        each = [*cited, *names, *notices]
        templates.append(
            [
                {"pairs": _template_bigrams(text), "is_notice": text in notices}
                for text in each
            ]
        )
    statements = [template["pairs"] for own in templates for template in own]
    prose = [own for own in paragraphs if not any(map(own.issuperset, statements))]
    examples = training.add_prose_context(training.generate_examples(wordings), prose)
    # The commonest n-grams come first, where the search for their weights ends soonest.
    uses = Counter(gram for own in prose for gram in own)
    vocabulary = sorted(
        {g for e in examples for g in e.grams}, key=lambda g: (-uses[g], g)
    )
    weights, biases = (
        own.round(4).tolist() for own in training.fit(examples, vocabulary)
    )
    return LicenceModel(wordings.families, vocabulary, weights, biases, templates)


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Per row: `doc_id`, its `licence` and that one's `probability`, `families` and `findings`.

    `findings` has an entry for each family predicted for a paragraph that is likelier a licence
    than `unknown`: its number from 0, its `text`, the `family` and its `probability`, the
    `resemblance` to a template, whether that makes it `confirmed`, and whether by a `notice`.
    `families` are the confirmed ones.

    `licence` is the one with the most evidence in the whole text: any grant before a reservation of
    rights, then the most notices, then the greatest sum of probabilities, then the later name. With
    none it is `unknown` with a null probability, as for null and empty texts. Texts are read whole,
    each row alone, even with a null or repeated id. Other columns are ignored. No rows give none.
    """

    def judge(paragraph: Column, number: Column) -> Column:
        sentences = split(paragraph, SENTENCE_BREAK_PATTERN)
        odds = transform(sentences, lambda sentence: model.probabilities(sentence))
        stating = F.filter(odds, lambda own: own[0] < 0.5)
        return bind(
            stating, lambda own: _paragraph_findings(model, number, paragraph, own)
        )

    judged = transform(split(text_or_empty(), PARAGRAPH_BREAK_PATTERN), judge)
    found = repartition_if_small(docs).select(
        "doc_id", flatten(array_compact(judged)).alias("findings")
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    families = sort_array(array_distinct(confirmed["family"]))

    def evidence(family: Column) -> Column:
        own = F.filter(confirmed, lambda finding: finding["family"] == family)
        return struct(
            (family != PROPRIETARY).alias("grants"),
            size(F.filter(own, lambda finding: finding["notice"])).alias("n_notices"),
            aggregate(own["probability"], lit(0.0), lambda a, b: a + b).alias("sum"),
            family.alias("family"),
            array_max(own["probability"]).alias("probability"),
        )

    best = array_max(transform(families, evidence))
    return found.select(
        "doc_id",
        coalesce(best["family"], lit(UNKNOWN)).alias("licence"),
        best["probability"].alias("probability"),
        families.alias("families"),
        "findings",
    )


def _paragraph_findings(
    model: LicenceModel, number: Column, paragraph: Column, stating: Column
) -> Column:
    """Those of one paragraph, given the probabilities of its sentences that state something."""

    def finding(family: Column, n: Column, grams: Column) -> Column:
        def share(template: Column) -> Column:
            return size(array_intersect(template["pairs"], grams)) / size(
                template["pairs"]
            )

        own = nested_literal(model.templates, TEMPLATES_SCHEMA)[n]
        probability = array_max(transform(stating, lambda odds: odds[n + 1]))
        resemblance = array_max(transform(own, share))
        by_notice = exists(
            own, lambda t: t["is_notice"] & (share(t) >= CONFIRMATION_THRESHOLD)
        )
        entry = struct(
            number.alias("paragraph"),
            paragraph.alias("text"),
            family.alias("family"),
            probability.alias("probability"),
            resemblance.alias("resemblance"),
            (resemblance >= CONFIRMATION_THRESHOLD).alias("confirmed"),
            by_notice.alias("notice"),
        )
        return when(probability >= 0.5, entry)

    def of_all_families(grams: Column) -> Column:
        families = nested_literal(model.families, "array<string>")
        return array_compact(
            transform(families, lambda family, n: finding(family, n, grams))
        )

    return when(size(stating) > 0, bind(model.features(paragraph), of_all_families))


def _template_bigrams(text: str) -> list[str]:
    """A template's distinct word pairs, or its only word."""
    return sorted(training.word_bigrams(training.split(text))) or training.split(text)


def _known_ngrams(text: Column, vocabulary: list[str]) -> Column:
    """The distinct words and pairs of neighbouring words that are in the vocabulary."""
    singles = [gram for gram in vocabulary if " " not in gram]
    pairs = [gram for gram in vocabulary if " " in gram]

    def with_pairs(known: Column) -> Column:
        joined = transform(
            known, lambda word, n: concat(word, lit(" "), get(known, n + 1))
        )
        return array_union(
            array_compact(known), F.filter(joined, lambda p: p.isin(pairs))
        )

    words = split(lower(text), WORD_BREAK_PATTERN)
    return bind(
        transform(words, lambda word: when(word.isin(singles), word)), with_pairs
    )
