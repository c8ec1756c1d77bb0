"""A small default sentiment lexicon for financial news, for callers that don't supply one."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType

from tickerloom.functions.columns import nested_literal
from tickerloom.sources.schemas import LEXICON

# Sentiment words grouped by valence, on a scale from -4 to 4.
WORDS_BY_VALENCE = {
    3.0: "breakthrough excellent exceptional outstanding soar soared soars stellar thriving",
    2.0: "beat beats bullish confident gain gained gains good great optimistic outperform "
    "profitable rally rallied rallies robust strong stronger success successful surge surged "
    "surges upgrade upgraded win wins",
    1.0: "approval approved expand expands favorable grew grow grows growth improve improved "
    "improves improvement positive profit profits rebound recover recovery rise rises rose stable",
    -1.0: "concern concerns cut cuts decline declined declines delay delayed drop dropped drops "
    "fall falls fell negative risk risks slow slowdown uncertain uncertainty volatile",
    -2.0: "adverse bad bearish disappointing downgrade downgraded fail failed fails impairment "
    "lawsuit layoffs loss losses miss missed misses poor recall slump warning warns weak weaker",
    -3.0: "bankrupt bankruptcy collapse collapsed crash crisis fraud plunge plunged plunges "
    "scandal terrible worst",
}
# Boosters raise or lower the intensity of a following sentiment word; negators flip its polarity.
BOOSTERS = {
    0.293: "considerably deeply extremely greatly highly sharply significantly substantially very",
    -0.293: "barely marginally modestly partly slightly somewhat",
}
NEGATORS = "can't cannot didn't doesn't don't isn't neither never no nor not wasn't without won't"


def build_default_lexicon(spark: SparkSession) -> DataFrame:
    """Build a `lexicon` DataFrame from the built-in word lists and Spark's English stop words."""
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    groups_by_kind = {
        "plain": {0.0: " ".join(sorted(stop_words))},
        "word": WORDS_BY_VALENCE,
        "booster": BOOSTERS,
        "negator": {0.0: NEGATORS},
    }
    entries = {
        token: dict(zip(LEXICON.names, (token, valence, kind, token in stop_words)))
        for kind, groups in groups_by_kind.items()
        for valence, tokens in groups.items()
        for token in tokens.split()
    }
    entries_col = nested_literal([*entries.values()], ArrayType(LEXICON).simpleString())
    return spark.range(1, numPartitions=1).select(inline(entries_col))
