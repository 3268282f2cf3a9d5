"""Detect license text by diagonal voting, using only built-in DataFrame functions.

Each word k-gram of a document that passes a prefilter on its leading words is hashed and joined to its positions in
the templates. Each hit votes for a diagonal: document position minus template position. A verbatim copy puts all its
votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals
are therefore merged into a span, which is then verified by counting the template words that it contains in template
order.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from shoalmark.functions.columns import all_of, prevent_inlining
from shoalmark.llm.license_templates import TEMPLATES, Template
from shoalmark.llm.texts import null_to_empty

# Matches a word in lowercased text: a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = "".join(
    char for char in map(chr, range(128)) if not re.match(WORD_PATTERN, char.lower())
)
NGRAM_WORDS = 3
MAX_DRIFT_WORDS = 8
MIN_SCORE = 0.8
# Limits the size of the template index, which is broadcast.
MAX_TEMPLATE_WORDS = 500_000


def _tokenize(text: Column) -> Column:
    """Split into ``WORD_PATTERN`` tokens. One pass lowercases and replaces separators, avoiding an expensive regex."""
    cleaned = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(cleaned, " "), "")


def _ngram_hash(width: int) -> Column:
    """Hash the ``width`` words starting at ``place``. An n-gram truncated by the end of the text matches nothing."""
    return xxhash64(
        lit(width), *(get("words", col("place") + offset) for offset in range(width))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], k: int, widths: Sequence[int]
) -> DataFrame:
    """Return one row per template k-gram. A template with fewer than ``k`` words yields a single, shorter n-gram."""
    fields = (zip(Template._fields, template) for template in templates)
    literals = array(
        *(
            struct(*(lit(value).alias(name) for name, value in template))
            for template in fields
        )
    )
    width = least(size("words"), lit(k))
    positions = (
        spark.range(1, numPartitions=1)
        .select(posexplode(literals).alias("number", "listed"))
        .withColumn("words", _tokenize(col("listed.text")))
        .withColumn("place", explode(sequence(lit(0), size("words") - width)))
    )
    return positions.select(
        coalesce(*(when(width == n, _ngram_hash(n)) for n in widths)).alias(
            "gram_hash"
        ),
        F.slice("words", col("place") + 1, width).alias("gram"),
        col("place").alias("template_place"),
        struct(
            "number", "listed.label", "listed.exact", size("words").alias("length")
        ).alias("template"),
    )


def _build_prefilter(template_words: Sequence[Sequence[str]], k: int) -> Column:
    """Check that each leading word of the n-grams at ``place`` occurs at the same offset in some template n-gram."""
    ngrams = [
        words[pos : pos + k]
        for words in template_words
        for pos in range(max(len(words) - k, 0) + 1)
    ]
    leading = [
        sorted({ngram[offset] for ngram in ngrams})
        for offset in range(min(map(len, ngrams)))
    ]
    return all_of(
        get("words", col("place") + offset).isin(words)
        for offset, words in enumerate(leading)
    )


def _find_ngram_hits(
    docs: DataFrame, index: DataFrame, widths: Sequence[int], prefilter: Column
) -> DataFrame:
    """Return exact n-gram matches against the templates, plus a sentinel row with a null template per document."""
    ngrams = docs.selectExpr(
        "*", "size(words) AS n_words", "explode(sequence(-1, size(words) - 1)) AS place"
    )
    ngrams = ngrams.filter((col("place") == -1) | prefilter)
    ngrams = ngrams.select(
        "*", posexplode(array(*map(_ngram_hash, widths))).alias("width_no", "gram_hash")
    )
    # Position -1 has no n-gram, so it never matches a template and can serve as the document's sentinel row.
    is_sentinel = (col("place") == -1) & (col("width_no") == 0)
    same_words = F.slice(
        "words", greatest(col("place") + 1, lit(1)), size("gram")
    ) == col("gram")
    join_condition = (
        (ngrams.gram_hash == index.gram_hash) & (col("place") >= 0) & same_words
    )
    return (
        ngrams.join(broadcast(index), join_condition, "left")
        .filter(isnotnull("template") | is_sentinel)
        .select(
            "key",
            "text_hash",
            "n_words",
            "template",
            "place",
            "template_place",
            size("gram").alias("width"),
        )
    )


def _count_aligned_words(hits: Column) -> Column:
    """Count the words that align in order in both document and template. ``hits`` must be sorted by position."""

    def advance(acc: Column, hit: Column) -> Column:
        end = hit.place + hit.width
        template_end = hit.template_place + hit.width
        n_added = least(hit.width, end - acc.end, template_end - acc.template_end)
        updated = struct(
            end.alias("end"),
            template_end.alias("template_end"),
            (acc.words + n_added).alias("words"),
        )
        return when(n_added > 0, updated).otherwise(acc)

    initial = struct(*(lit(0).alias(name) for name in ("end", "template_end", "words")))
    return aggregate(hits, initial, advance).words


def _build_spans(hits: DataFrame, doc_keys: Sequence[str], max_drift: int) -> DataFrame:
    """Count the votes per diagonal, merge nearby diagonals into spans, and collect each span's hits in document order.

    An n-gram that repeats in a template also votes for spurious diagonals. Within a span, each document position, and
    then each template position, is therefore assigned to the diagonal with the most votes.
    """
    group_keys = [*doc_keys, "template"]
    diagonals = hits.groupBy(
        *group_keys, (col("place") - col("template_place")).alias("diagonal")
    ).agg(
        count("*").alias("votes"),
        collect_set(struct("place", "template_place", "width")).alias("hits"),
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    drift = when(col("template.exact"), 0).otherwise(
        least(lit(max_drift), col("template.length") / 4)
    )
    is_new_span = col("diagonal") - lag("diagonal").over(window) > drift
    merged = diagonals.withColumn("is_apart", is_new_span).withColumn(
        "span", count_if("is_apart").over(window)
    )

    span_hits = merged.select(*group_keys, "span", "votes", "diagonal", inline("hits"))
    for position_col in ("place", "template_place"):
        top_voted = F.max(struct("votes", "diagonal")).over(
            Window.partitionBy(*group_keys, "span", position_col)
        )
        span_hits = span_hits.withColumn("strongest", top_voted.diagonal).filter(
            "strongest <=> diagonal"
        )
    return span_hits.groupBy(*group_keys, "span").agg(
        F.max("votes").alias("votes"),
        sort_array(collect_list(struct("place", "template_place", "width"))).alias(
            "hits"
        ),
        F.min("place").alias("first_word"),
        F.max(col("place") + col("width") - 1).alias("last_word"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_column: str = "doc_id",
    text: str = "text",
    k: int = NGRAM_WORDS,
    max_drift: int = MAX_DRIFT_WORDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan for license text, returning the id, ``n_words`` and ``matches`` (sorted by position) of each input row.

    A match has ``first_word`` and ``last_word`` (0-based, inclusive), the template's ``label`` and ``exact`` flag, and
    a ``score``: the aligned word count divided by the length of the template or the span, whichever is longer. Exact
    templates require a score of 1, and others ``min_score``. When fuzzy matches with different labels mostly overlap,
    only the best is kept. Only ASCII letters are lowercased.

    A null or empty text has no words and no matches. Null and duplicate ids are preserved; other columns are dropped.
    Only hits are shuffled, never texts.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    lengths = [len(words) for words in template_words]
    if min(lengths, default=0) < 1 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"There must be templates, each with a word, and at most {MAX_TEMPLATE_WORDS:,} words in all"
        )
    widths = sorted({min(k, length) for length in lengths})
    tokenized = docs.select(
        col(id_column).alias("key"), null_to_empty(text).alias("text")
    )
    tokenized = tokenized.withColumn("text_hash", xxhash64("text"))
    tokenized = tokenized.withColumn("words", prevent_inlining(_tokenize(col("text"))))
    index = _build_template_index(docs.sparkSession, templates, k, widths)
    hits = _find_ngram_hits(
        tokenized.drop("text"), index, widths, _build_prefilter(template_words, k)
    )

    doc_keys = ["key", "text_hash", "n_words"]
    spans = _build_spans(hits.repartition("key", "text_hash"), doc_keys, max_drift)
    length = greatest("template.length", col("last_word") - col("first_word") + 1)
    scored = spans.withColumn("score", _count_aligned_words(col("hits")) / length)
    is_verified = col("score") >= when(col("template.exact"), 1.0).otherwise(min_score)
    match = struct(
        "first_word", "last_word", "template.label", "template.exact", "score"
    )
    doc_matches = scored.groupBy(*doc_keys).agg(
        sort_array(collect_list(when(is_verified, match))).alias("matches"),
        F.max(when(isnull("template"), col("votes"))).alias("copies"),
    )
    return doc_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        col("key").alias(id_column),
        col("n_words").cast("long"),
        _drop_overlapping_matches(col("matches")).alias("matches"),
    )


def _drop_overlapping_matches(matches: Column) -> Column:
    """Drop a fuzzy match if a higher-scoring fuzzy match with a different label covers most of it.

    For example, an LGPL notice also matches the GPL template, with "Lesser" treated as an insertion.
    """

    def is_superseded(match: Column) -> Column:
        def supersedes(other: Column) -> Column:
            overlap = (
                least(match.last_word, other.last_word)
                - greatest(match.first_word, other.first_word)
                + 1
            )
            covers_most = 2 * overlap > match.last_word - match.first_word + 1
            return (
                (other.score > match.score)
                & ~other.exact
                & (other.label != match.label)
                & covers_most
            )

        return (match.score < 1) & exists(matches, supersedes)

    return F.filter(matches, lambda match: ~is_superseded(match))
