"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized (folded) text."""

import math
import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import frames
from gaugeline.llm.labels import labelled_sample

# Cyrillic and Greek letters that look like Latin ones in upper or lower case.
_HOMOGLYPHS = {
    **str.maketrans("авекмнорстухѕіјһԁԛԝӏ", "abekmhopctyxsijhdqwl"),
    **str.maketrans("αβεζηικμνορτυχı", "abezhikmnoptuxi"),
}
# Leetspeak substitutions. Since 1 can mean either i or l, both letters normalize to i.
_LEETSPEAK_TABLE = bytes.maketrans(b"01345789@$!l", b"oieastbgasii")
_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(map(chr, _HOMOGLYPHS))}]+")
_ZERO_WIDTH_PATTERN = regex.compile(r"[\p{Mn}\p{Cf}]+")
_WORD = re.compile(r"[@$]?[^\W_]+(?:(?:[@$]+|!)[^\W_]+)*")
_NUMBER = re.compile(r" [0-9]+(?= )")
_ACCENTED = re.compile("[\u00c0-\u024f\u1e00-\u1eff]")

# Candidate terms for a word: the word itself, and its prefixes of four to eight letters as wildcard stems.
_CANDIDATE_TERMS_SQL = """array_append(
    transform(filter(sequence(4, 8), size -> size <= length(word)), size -> concat(left(word, size), '*')), word)"""
# A single MinHash over a text's word trigrams, which near-duplicates are likely to share.
_MINHASH_SQL = "array_min(transform(words, (word, at) -> xxhash64(word, get(words, at + 1), get(words, at + 2))))"
# The prior odds that a term is abusive, and the fraction of an abusive term's occurrences that are in toxic texts.
_PRIOR_ODDS, _ABUSIVE_PRECISION = 1e-3, 0.9


def fold(text: str) -> str:
    """Normalize text to undo common obfuscation, returning its words separated and surrounded by single spaces.

    Normalizes case and width, strips combining marks and invisible characters, and maps homoglyphs to Latin.
    A symbol is treated as a letter only if a letter or digit follows it, and all-digit words become ``#``.
    """
    normalized = _ZERO_WIDTH_PATTERN.sub(
        "", unicodedata.normalize("NFKC", text).casefold()
    )
    latin = _HOMOGLYPH_PATTERN.sub(
        lambda match: match[0].translate(_HOMOGLYPHS), normalized
    )
    return (
        _NUMBER.sub(" #", " ".join(["", *_WORD.findall(latin), ""]))
        .encode()
        .translate(_LEETSPEAK_TABLE)
        .decode()
    )


def _strip_accents(folded: str) -> str:
    """Strip accents, preserving character offsets. Accents distinguish words but are also used for obfuscation."""
    return _ACCENTED.sub(
        lambda match: unicodedata.normalize("NFD", match[0])[0].translate(
            _LEETSPEAK_TABLE
        ),
        folded,
    )


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with weights from 0 to 1. A trailing ``*`` matches the last word as a prefix.

    Unaccented terms also match accented text. Matches that start inside one of the ``exceptions``
    are ignored. A text's density is its total match weight divided by the sum of its word count and
    ``padding_words``. A density of ``half_density`` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    half_density: float = 0.002
    padding_words: int = 100


# Common English insults, context-dependent insults, and an allowlist of harmless phrases.
SEED_LEXICON = Lexicon(
    {
        **dict.fromkeys(
            (
                "asshole*",
                "bastard",
                "cretin",
                "dumbass",
                "idiot*",
                "imbecile*",
                "moron*",
                "scumbag*",
            ),
            1.0,
        ),
        **dict.fromkeys(("go to hell", "kill yourself", "piece of shit"), 1.0),
        **dict.fromkeys(
            (
                "dumb",
                "jerk",
                "loser",
                "pathetic",
                "scum",
                "shut up",
                "stupid",
                "worthless",
            ),
            0.5,
        ),
    },
    (
        "dumb luck",
        "dumb waiter",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash can",
    ),
)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    seed: Lexicon = SEED_LEXICON,
    max_rows: int = 20_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend ``seed`` with up to ``max_terms`` terms from a ``labelled_sample`` of at most ``max_rows`` documents.

    A term's weight is the posterior probability that it is abusive, penalized for occurrences in clean texts.
    Near-duplicates count once, so that a widely copied text does not make all of its words look toxic.
    Scores are calibrated so the median toxic text scores 0.9. Returns ``seed`` if either class is missing.
    """
    with frames.working_tables(documents.sparkSession, "lexicon") as materialize:
        sample = materialize(labelled_sample(documents, labels, column, max_rows))
        label_counts = dict(sample.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return seed
        terms = _estimate_term_weights(
            sample, seed, toxic_share=label_counts[1] / sum(label_counts.values())
        )
        learned_weights = dict(
            terms.orderBy(F.desc("weight"), "term").limit(max_terms).collect()
        )
        lexicon = replace(seed, weights={**seed.weights, **learned_weights})
        median_density = (
            score_toxicity(sample.filter("label = 1"), lexicon)
            .agg(F.median("density"))
            .first()[0]
        )
    return (
        replace(lexicon, half_density=median_density / 9) if median_density else lexicon
    )


def _estimate_term_weights(
    sample: DataFrame, seed: Lexicon, toxic_share: float
) -> DataFrame:
    """Estimate term weights. A text counts fully if the term alone would make it toxic, fractionally if too long."""

    def normalize_batch(texts: pa.Array) -> frames.Columns:
        folded = list(map(fold, texts.to_pylist()))
        return {"text": folded, "bare": list(map(_strip_accents, folded))}

    word_columns = {
        "words": F.split(F.trim("text"), " "),
        "bare_words": F.split(F.trim("bare"), " "),
    }
    folded = frames.annotate(
        sample, normalize_batch, "text string, bare string"
    ).withColumns(word_columns)
    deduplicated = folded.groupBy("label", F.expr(_MINHASH_SQL).alias("family")).agg(
        F.expr("min(struct(text, bare)) AS one")
    )
    exploded_words = (
        deduplicated.select("label", "family", "one.*")
        .withColumns(word_columns)
        .selectExpr(
            "label",
            "family",
            f"1 / (2 * {seed.half_density}D * (size(words) + {seed.padding_words})) AS use",
            "explode(concat(words, array_except(bare_words, words))) AS word",
        )
    )
    terms = exploded_words.filter("length(word) > 2").withColumn(
        "term", F.explode(F.expr(_CANDIDATE_TERMS_SQL))
    )
    contributions = terms.groupBy("label", "family", "term").agg(
        F.expr("least(sum(use), 1) AS use")
    )
    term_counts = contributions.groupBy("term").agg(
        F.expr("sum(label * use) AS toxic"), F.expr("sum((1 - label) * use) AS clean")
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_likelihood_ratio = _ABUSIVE_PRECISION / toxic_share
    clean_likelihood_ratio = (1 - toxic_share) / (1 - _ABUSIVE_PRECISION)
    posterior = 1 / (
        1
        + F.exp(
            clean * math.log(clean_likelihood_ratio)
            - toxic * math.log(toxic_likelihood_ratio)
        )
        / _PRIOR_ODDS
    )
    return term_counts.select(
        "term", (posterior * (toxic / (toxic + clean)) ** 3).alias("weight")
    ).filter("weight >= 0.25")


def score_toxicity(documents: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, the underlying ``density`` and the sorted ``matched_terms``.

    If several terms start at the same word, only the highest-weighted one counts. Null or empty text scores 0.
    """
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score_batch(column: pa.Array) -> frames.Columns:
        densities, terms = np.zeros(len(column)), []
        for index, folded in enumerate(map(fold, column.fill_null("").to_pylist())):
            matches = _find_matches(_build_automaton(broadcast_lexicon), folded)
            padded_length = max(
                folded.count(" ") - 1 + broadcast_lexicon.value.padding_words, 1
            )
            densities[index] = (
                math.fsum(weight for weight, _ in matches) / padded_length
            )
            terms.append(sorted({term for _, term in matches}))
        scores = densities / (densities + broadcast_lexicon.value.half_density)
        return {"score": scores, "density": densities, "matched_terms": terms}

    return frames.annotate(
        documents,
        score_batch,
        "score double, density double, matched_terms array<string>",
    )


@lru_cache(maxsize=1)
def _build_automaton(lexicon: Broadcast) -> ahocorasick.Automaton:
    """Map each folded pattern to its length and ``(weight, term)`` entry (None for exceptions). Cached per worker."""
    by_weight = sorted((weight, term) for term, weight in lexicon.value.weights.items())
    patterns = {
        fold(term).removesuffix(" " * term.endswith("*")): (weight, term)
        for weight, term in by_weight
    }
    automaton = ahocorasick.Automaton()
    for pattern, entry in {
        **patterns,
        **dict.fromkeys(map(fold, lexicon.value.exceptions)),
    }.items():
        if pattern.strip():
            automaton.add_word(pattern, (len(pattern), entry))
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, folded: str
) -> list[tuple[float, str]]:
    best_by_start, excluded_offsets = {}, set()
    variants = {folded, _strip_accents(folded)} if len(automaton) else ()
    for end_index, (length, entry) in chain.from_iterable(
        map(automaton.iter, variants)
    ):
        start = end_index - length + 1
        if entry:
            best_by_start[start] = max(entry, best_by_start.get(start, entry))
        else:
            excluded_offsets.update(range(start, end_index))
    return [
        entry for start, entry in best_by_start.items() if start not in excluded_offsets
    ]
