"""Tests for lexicon matching and learning. The insults and their obfuscated forms are synthetic test data."""

import random

import pytest

from gaugeline.llm.toxicity import SEED_LEXICON, Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    make_dataframe,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {
        "idiot*": 1.0,
        "idiots": 0.2,
        "loser": 0.5,
        "stupid": 0.5,
        "sot": 1.0,
        "shut up": 0.3,
    },
    exceptions=["idiot proof"],
)


def test_matches_obfuscated_terms_and_ignores_benign_uses(spark):
    expected_matches = {
        "You IDIOT!!": ["idiot*"],
        "1d10ts and a 1o53r": ["idiot*", "loser"],
        "іdіоt, lοser": ["idiot*", "loser"],
        "ｉｄｉｏｔ lo​ser stúpïd": ["idiot*", "loser", "stupid"],
        "$tup!d loser$$$": ["loser", "stupid"],
        "Shut\n  up.": ["shut up"],
        "An Idiot-proof lid.": [],
        "idiot proof idiot": ["idiot*"],
        "closer, losers, room 507, shut upstairs": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    scored_df = score_toxicity(make_documents(spark, list(expected_matches)), LEXICON)
    assert collect_by_doc_id(scored_df, "matched_terms") == list(
        expected_matches.values()
    )
    assert [score > 0 for score in collect_by_doc_id(scored_df, "score")] == list(
        map(bool, expected_matches.values())
    )


def test_matches_are_weighted_and_normalized_by_length(spark):
    scored_df = score_toxicity(
        make_documents(
            spark, ["idiots loser loser", f"{generate_text(0, 49_899)} idiot"]
        ),
        LEXICON,
    )
    assert collect_by_doc_id(scored_df, "density") == pytest.approx(
        [2 / 103, 1 / 50_000]
    )
    short_doc_score, long_doc_score = collect_by_doc_id(scored_df, "score")
    assert short_doc_score > 0.9 and long_doc_score < 0.01


def test_empty_lexicon_scores_zero(spark):
    assert collect_by_doc_id(
        score_toxicity(make_documents(spark, ["idiot"]), Lexicon({"*": 1.0})), "score"
    ) == [0]


def test_learns_new_insults_but_not_benign_words_from_near_duplicates(spark):
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 100, 300)} {' '.join(random.Random(seed).choices(['zörkwat', 'zörkwix', 'vrumph'], k=3))}"

    duplicated_text = f"{generate_toxic_text(0)} quaint parlour"
    toxic_texts = [
        *map(generate_toxic_text, range(1, 30)),
        *(f"{duplicated_text} {n}x" for n in range(20)),
    ]
    texts = [*toxic_texts, *(generate_text(seed, 100, 300) for seed in range(100, 400))]
    labels_df = make_dataframe(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    lexicon = learn_lexicon(make_documents(spark, texts), labels_df)

    unseen_texts = [
        generate_toxic_text(500),
        f"{generate_text(501, 60, 300)} zörkle zörkle",
        generate_text(502, 100, 300),
        "a quaint parlour",
    ]
    scores = collect_by_doc_id(
        score_toxicity(make_documents(spark, unseen_texts), lexicon), "score"
    )
    assert [score >= 0.7 for score in scores] == [True, True, False, False]


def test_single_class_labels_fall_back_to_seed_lexicon(spark):
    assert (
        learn_lexicon(
            make_documents(spark, ["a b"]),
            make_dataframe(spark, [(0, 1)], LABELS_SCHEMA),
        )
        == SEED_LEXICON
    )
