"""Detect licence text using a positional inverted index of each template's rarest words.

A template that allows ``k`` substitutions is indexed by its ``k + 2`` words with the highest
inverse document frequency in the corpus, so every match contains at least two of them. Each indexed
word in a document votes for the start positions implied by its postings. Only positions with two
votes are verified against the template and its key phrases. Frequencies therefore affect the cost
but never the result. The scan uses only built-in expressions and needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pricetide.llm import corpus
from pricetide.llm.license_templates import LOOKALIKE, TEMPLATES, WORD_PATTERN, Template
from pricetide.operators.frames import with_columns_evaluated_once


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``matches``, ordered by position, for each row.

    A match has a ``label``, ``is_base``, a zero-based ``start`` word, a ``length`` in words and a
    ``score``, the fraction of the template's words that are unchanged. Matches may overlap. Null
    and empty texts have no matches, and the cost is linear in text length. Rows are processed
    independently: null ids are passed through, and duplicate rows produce duplicate results.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    lowered = lower(replace(corpus.text(), *map(lit, LOOKALIKE)))
    words = regexp_extract_all(lowered, lit(WORD_PATTERN), 0)
    postings = rare_word_postings(
        templates, _document_frequencies(docs, words, templates)
    )

    df = with_columns_evaluated_once(
        docs.select(corpus.doc_id(), "text"), words=words
    ).drop("text")
    df = with_columns_evaluated_once(df, votes=_votes(postings, len(templates)))
    n_words = size("words").cast("long").alias("n_words")
    return df.select("doc_id", n_words, _matches(templates).alias("matches"))


def summarize_licenses(scanned: DataFrame) -> DataFrame:
    """Summarize each scanned row with its base match positions, all labels and the best score.

    Rows without a match get empty strings for the label lists, null positions and a score of 0.
    """
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match.is_base)

    def format_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def rare_word_postings(
    templates: Sequence[Template], frequencies: Mapping[str, int]
) -> dict[str, list[tuple[int, int]]]:
    """Map each template's rarest words to their ``(template index, word offset)`` postings."""
    postings = defaultdict(list)
    for template_idx, template in enumerate(templates):
        rarest = sorted(
            enumerate(template.words), key=lambda entry: frequencies.get(entry[1], 0)
        )
        for offset, word in rarest[: template.max_changes + 2]:
            postings[word].append((template_idx, offset))
    return postings


def _document_frequencies(
    docs: DataFrame, words: Column, templates: Sequence[Template]
) -> dict[str, int]:
    """Count the documents containing each template word, collecting at most one row per word."""
    vocabulary = sorted({word for template in templates for word in template.words})
    occurrences = docs.select(
        explode(array_intersect(words, lit(vocabulary))).alias("word")
    )
    return dict(occurrences.groupBy("word").count().collect())


def _votes(postings: Mapping[str, list[tuple[int, int]]], n_templates: int) -> Column:
    """Return a row's sorted votes, each encoded as ``start * n_templates + template_idx``."""
    shifts = map_from_arrays(
        lit(list(postings)),
        lit(
            [
                [idx - pos * n_templates for idx, pos in entries]
                for entries in postings.values()
            ]
        ),
    )
    words = col("words")
    hits = array_compact(
        transform(words, lambda word, pos: when(word.isin(*postings), pos))
    )

    def encode_votes(pos: Column) -> Column:
        return transform(
            shifts[words[pos]], lambda shift: pos.cast("long") * n_templates + shift
        )

    return sort_array(flatten(transform(hits, encode_votes)))


def _matches(templates: Sequence[Template]) -> Column:
    votes, words = col("votes"), col("words")
    template_records = array(*map(_template_record, templates))

    def get_template(vote: Column) -> Column:
        return template_records[pmod(vote, len(templates)).cast("int")]

    def has_enough_votes(vote: Column, idx: Column) -> Column:
        return vote == get(votes, idx + get_template(vote).votes_needed - 1)

    def verify_match(vote: Column) -> Column:
        template = get_template(vote)
        start = floor(vote / len(templates))
        length = size(template.words)

        def word_matches(offset: Column) -> Column:
            return get(words, (start + offset).cast("int")) == template.words[offset]

        n_unchanged = size(F.filter(sequence(lit(0), length - 1), word_matches))
        is_match = (
            start.between(0, size(words) - length)
            & (n_unchanged >= length - template.max_changes)
            & forall(template.key_offsets, word_matches)
        )
        match = struct(
            template.label.alias("label"),
            template.is_base.alias("is_base"),
            start.alias("start"),
            length.alias("length"),
            (n_unchanged / length).alias("score"),
        )
        return when(is_match, match)

    return array_compact(
        transform(array_distinct(F.filter(votes, has_enough_votes)), verify_match)
    )


def _template_record(template: Template) -> Column:
    return struct(
        lit(template.label).alias("label"),
        lit(template.is_base).alias("is_base"),
        lit(template.words).alias("words"),
        lit(template.key_offsets).cast("array<int>").alias("key_offsets"),
        lit(template.max_changes).alias("max_changes"),
        lit(min(2, len(template.words) - template.max_changes)).alias("votes_needed"),
    )
