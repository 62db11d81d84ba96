"""Test lexicon-based toxicity scoring. All insults and their obfuscated forms are synthetic test data."""

import zlib
from random import Random

import pytest

from cardvigil.llm import queries
from cardvigil.llm.lexicon import Lexicon
from cardvigil.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    train_lexicon,
    score_toxicity,
)
from cardvigil.runtime.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns, documents, create_docs_df, sample
from tests.support import assert_same_rows, get_data_dir, collect_row_counts

LEXICON = Lexicon(
    {"idiot*": 1, "loser": 1, "ass": 0.5, "trash": 0.5, "shut up": 0.25},
    ("trash can", "idiotyp*"),
)
LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!",
        "idiotic",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ídìöt",
    ]
    + ["id​i\xadot", "$$$idiot###"]
    + ["1o5er", "lo$er!", "a$$", "@ss.", "shut\n  up", "trash cannot"],
)
def test_detects_obfuscated_terms(text):
    assert LEXICON.measure(f"you {text} there")[2].total() == 1


@pytest.mark.parametrize(
    "text",
    [
        "closer",
        "losers",
        "class assignment",
        "the Trash  can",
        "idiotype",
        "room 455",
        "",
    ],
)
def test_benign_words_score_zero(text):
    assert LEXICON.measure(text)[0] == 0


def test_accented_entry_matches_only_same_accents():
    assert (
        Lexicon({"r\xe2t*": 1}).measure("R\xc2T ra\u0302te rate r\xe0t")[2].total() == 2
    )


def test_length_normalized_score_is_preserved_by_json_round_trip():
    text = "idiot, loser; trash in the trash can"
    assert Lexicon.from_json(LEXICON.to_json()).measure(text)[:2] == (2.5 / 27, 7)


def test_scores_full_text_of_every_row(spark):
    filler = "fine " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "idiot"),
        (None, "idiot"),
        (3, filler + "idiot"),
        (4, filler + "idiot " * 900),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    scored_df = score_toxicity(docs_df, LEXICON)
    predictions = collect_row_counts(
        scored_df, "doc_id", "predicted", "score > 0", "score < 1 AND size = 'mine'"
    )
    expected = [
        (1, 0, False),
        (2, 0, False),
        (None, 1, True),
        (None, 1, True),
        (3, 0, True),
        (4, 1, True),
    ]
    assert_same_rows(predictions, [(*row, True) for row in expected])
    assert_same_rows(
        collect_row_counts(drop_toxic(docs_df, LEXICON), "doc_id", "score"),
        [(doc_id, "mine") for doc_id in (1, 2, 3)],
    )
    assert score_toxicity(documents(spark, []), LEXICON).isEmpty()


def test_training_learns_words_stems_and_exceptions(spark):
    rng, texts = Random(1), []

    def generate_word():
        return "".join(rng.choices("bcdfghkmnp", k=3))

    for doc_id in range(500):
        words = [generate_word() for _ in range(40)]
        if doc_id % 5 == 0:
            words.insert(
                rng.randrange(40), rng.choice(["rotter", "zorvu" + generate_word()])
            )
        elif doc_id % 70 == 1:
            words.insert(rng.randrange(40), "rotter dam")
        texts.append(words)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    lexicon = train_lexicon(
        with_conflicting_columns(documents(spark, [*texts, None])),
        create_local_df(spark, labels, LABEL_COLUMNS),
    )
    assert lexicon.weights.keys() == {"rotter", "zorvu*"} and lexicon.exceptions == (
        "rotter dam",
    )
    unseen_df = documents(
        spark, ["a Z0RVUxyz b", "a r0tter", "to Rotter Dam", "rotterdam"]
    )
    assert [row.predicted for row in score_toxicity(unseen_df, lexicon).collect()] == [
        1,
        1,
        0,
        0,
    ]


def test_word_shared_with_clean_texts_is_toxic_only_at_high_frequency(spark):
    texts = [
        [f"a{doc_id}", *["so"] * 100, *["darn"] * (4, 1, 0, 0)[doc_id % 4]]
        for doc_id in range(200)
    ]
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)], LABEL_COLUMNS
    )
    scored_df = score_toxicity(
        documents(spark, texts[:4]), train_lexicon(documents(spark, texts), labels_df)
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 0, 0, 0]


def test_training_without_examples_returns_empty_lexicon(spark):
    docs_df = documents(spark, ["idiot a", "idiot b"])
    lexicon = train_lexicon(
        docs_df,
        create_local_df(spark, [(0, 1), (1, 1)], LABEL_COLUMNS),
        TrainingConfig(max_examples=0),
    )
    assert not lexicon.weights and drop_toxic(docs_df, lexicon).count() == 2


def test_predicts_held_out_labels(spark):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    pairs = [
        (label["toxic"], row.predicted)
        for label in sample("labels", "sf0.1")
        if (row := scores[label["doc_id"]]).held_out
    ]
    true_positives, false_negatives, false_positives = (
        pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    # Nearly 1% of texts are labeled toxic but share no discriminative word with any other toxic text.
    assert (
        true_positives > 50
        and false_positives <= 0.02 * true_positives
        and false_negatives <= 0.01 * len(pairs)
    )
