"""Score documents with a `Lexicon` of toxic terms, and train such a lexicon on labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.llm.batches import make_row_udf, split_into_slices
from cardvigil.llm.columns import (
    quoted_col,
    deduplicate_by_id,
    sanitized_text_col,
    with_struct_fields,
)
from cardvigil.llm.lexicon import Lexicon, normalize_text
from cardvigil.llm.lexicon_fitting import TrainingData, fit_lexicon
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize, scratch_scope

_SCORE_SCHEMA = "struct<score: double, predicted: int, n_words: bigint, n_matches: bigint, terms: array<string>>"
_STEM_LENGTHS = range(3, 10)
_MAX_OCCURRENCES_PER_EXAMPLE = 4


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Add or replace ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``n_words``, ``n_matches`` and ``terms``.

    The score is computed from the full text and ignores all other columns. Returns one row per input row,
    without a shuffle. Null or empty text scores 0, as does any text when the lexicon is empty.
    """
    return with_struct_fields(
        documents,
        make_row_udf(partial(_score_text, lexicon), _SCORE_SCHEMA)(
            sanitized_text_col(text)
        ),
    )


def drop_toxic(documents: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return documents.filter(
        make_row_udf(partial(_score_text, lexicon), _SCORE_SCHEMA)(
            sanitized_text_col(text)
        )["predicted"]
        == 0
    )


def _score_text(lexicon: Lexicon, text: str) -> tuple:
    density, word_count, term_counts = lexicon.measure(text)
    score = density / (density + lexicon.threshold)
    return (
        score,
        int(score >= 0.5),
        word_count,
        term_counts.total(),
        sorted(term_counts),
    )


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a lexicon.

    ``max_examples`` caps the number of labelled documents, which are sampled by a hash of their ids.
    ``max_terms`` caps the number of candidate terms and of exceptions, so the count matrix used to fit the
    weights has at most ``max_examples * max_terms`` entries. A term must occur in at least ``min_support``
    toxic examples, and must reduce the log loss by ``term_cost``.
    """

    max_examples: int = 30_000
    max_terms: int = 1_000
    min_support: int = 2
    term_cost: float = 7.0


def train_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    exceptions: Sequence[str] = (),
) -> Lexicon:
    """Learn terms, weights, padding and additional exceptions from documents labelled 1 (toxic) or 0.

    Terms are words and word stems. Rows with a null id or label are ignored. Texts are deduplicated, and a
    text with conflicting labels is treated as toxic. Returns an empty lexicon if there are no toxic examples.
    """
    with scratch_scope(documents.sparkSession):
        examples = materialize(
            _sample_examples(documents, labels, config.max_examples, key, text, label)
        )
        lexicon = _fit_lexicon(
            examples, _select_candidate_terms(examples, config), config
        )
        learned_exceptions = (
            _find_exception_phrases(examples, lexicon, config)
            if lexicon.weights
            else []
        )
        return replace(lexicon, exceptions=(*exceptions, *learned_exceptions))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, limit: int, key: str, text: str, label: str
) -> DataFrame:
    """Sample normalized texts (``folded``) with their ``toxic`` labels. At most ``limit`` ids are broadcast."""
    valid_labels = labels.select(
        quoted_col(key).alias("id"), quoted_col(label).cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels = (
        aggregate_by(valid_labels, ["id"], "max(toxic) AS toxic")
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    texts = documents.select(
        quoted_col(key).alias("id"), sanitized_text_col(text).alias("text")
    )
    labelled = deduplicate_by_id(
        texts.join(F.broadcast(materialize(sampled_labels)), "id"), "id", "text"
    )
    deduplicated = aggregate_by(labelled, ["text"], "max(toxic) AS toxic")
    return deduplicated.select(
        make_row_udf(normalize_text, "string")("text").alias("folded"), "toxic"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``support`` (toxic examples) and ``merit`` (toxic minus clean occurrences) per word and stem in each slice.

    Occurrences are capped at `_MAX_OCCURRENCES_PER_EXAMPLE` so that a text repeating one word can't dominate.
    """
    for batch_slice in (
        batch[row_slice]
        for batch in batches
        for row_slice in split_into_slices(batch["folded"])
    ):
        tokens = pc.ascii_split_whitespace(batch_slice["folded"])
        is_toxic = batch_slice["toxic"].to_numpy(zero_copy_only=False)
        words = tokens.flatten().dictionary_encode()
        example_indices = tokens.value_parent_indices().to_numpy()
        for stem_length in (None, *_STEM_LENGTHS):
            terms = words.dictionary
            if stem_length:
                stems = pc.utf8_replace_slice(terms, stem_length, 2**31 - 1, "*")
                terms = pc.if_else(
                    pc.greater_equal(pc.utf8_length(terms), stem_length), stems, ""
                )
            terms = terms.dictionary_encode()
            num_terms = len(terms.dictionary)
            pair_keys = (
                example_indices * num_terms
                + terms.indices.to_numpy()[words.indices.to_numpy()]
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            toxic_mask = is_toxic[pair_keys // num_terms]
            signed_counts = np.where(toxic_mask, 1, -1) * counts.clip(
                max=_MAX_OCCURRENCES_PER_EXAMPLE
            )
            support, merit = (
                np.bincount(pair_keys % num_terms, values, num_terms)
                for values in (toxic_mask, signed_counts)
            )
            yield pa.record_batch(
                {"term": terms.dictionary, "support": support, "merit": merit}
            )


def _select_candidate_terms(examples: DataFrame, config: TrainingConfig) -> list[str]:
    """Return the top terms by descending ``merit``, breaking ties in favour of the more specific term."""
    counts = examples.mapInArrow(
        _count_terms, "term string, support double, merit double"
    ).filter("term != ''")
    ranked_terms = (
        aggregate_by(counts, ["term"], "sum(support) AS support", "sum(merit) AS merit")
        .filter(f"support >= {config.min_support} AND merit > 0")
        .orderBy(
            F.desc("merit"),
            F.col("term").endswith("*"),
            F.length("term").desc(),
            "term",
        )
    )
    return [row.term for row in ranked_terms.limit(config.max_terms).collect()]


def _fit_lexicon(
    examples: DataFrame, terms: list[str], config: TrainingConfig
) -> Lexicon:
    """Count the candidate terms in every example, and fit their weights on those counts."""
    matcher = Lexicon(dict.fromkeys(terms, 1.0))
    term_indices = {term: index for index, term in enumerate(terms)}

    def count_occurrences(normalized: str) -> tuple:
        term_counts = Counter(
            term_indices[term] for *_, term in matcher.occurrences(normalized)
        )
        return normalized.count(" ") - 1, list(term_counts), list(term_counts.values())

    count_udf = make_row_udf(
        count_occurrences, "struct<words: int, terms: array<int>, times: array<int>>"
    )
    table = with_struct_fields(examples, count_udf("folded")).drop("folded").toArrow()
    training_data = TrainingData(
        is_toxic=table["toxic"].to_numpy(),
        words=table["words"].to_numpy(),
        example=pc.list_parent_indices(table["terms"]).to_numpy(),
        term=pc.list_flatten(table["terms"]).to_numpy(),
        times=pc.list_flatten(table["times"]).to_numpy(),
    )
    return fit_lexicon(terms, training_data, config.term_cost)


def _find_exception_phrases(
    examples: DataFrame, lexicon: Lexicon, config: TrainingConfig
) -> list[str]:
    """Return the words and bigrams around a match that recur in clean examples and never occur in toxic ones."""

    def extract_phrases(normalized: str) -> list[str]:
        phrases = set()
        for start, _ in lexicon.matches(normalized):
            stop = normalized.index(" ", start)
            prev_start = normalized.rfind(" ", 0, start - 1) + 1
            next_stop = max(normalized.find(" ", stop + 1), stop)
            phrases |= {
                normalized[start:stop],
                normalized[prev_start:stop].strip(),
                normalized[start:next_stop],
            }
        return list(phrases)

    candidates = examples.select(
        F.explode(make_row_udf(extract_phrases, "array<string>")("folded")).alias(
            "phrase"
        ),
        "toxic",
    )
    non_toxic = aggregate_by(
        candidates, ["phrase"], "count(*) AS examples", "max(toxic) AS toxic"
    ).filter(f"NOT toxic AND examples > {config.min_support}")
    return [
        row.phrase
        for row in non_toxic.orderBy(F.desc("examples"), "phrase")
        .limit(config.max_terms)
        .collect()
    ]
