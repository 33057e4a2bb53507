"""Detect licence texts and notices using the Dice coefficient over word bigrams.

A licence may span a whole file, a paragraph or a single line, so all three are compared with the
templates. A template-sized span is also extracted wherever a template's prefix occurs, to detect
licences that start mid-line or are immediately followed by code.

For texts with ``a`` and ``b`` bigrams, ``c`` of them shared, the coefficient is ``2c / (a + b)``.
Its upper bound is ``2 min(a, b) / (a + b)``, so a length filter prunes most templates. ``c`` is also
bounded by the number of bigrams with both words in the template vocabulary, which prunes most
passages. Only built-in Spark expressions are used, and only matching bigrams are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.llm.licence_templates import TEMPLATES

_MAX_TEMPLATE_CHARACTERS = 8 << 20
# Matches punctuation and symbols, except the dot in a version like 2.1, and a version's trailing ".0".
_SEPARATOR_PATTERN = r"[^a-z \n\p{L}\p{N}](?:(?<=\d\.)0(?!\.?\d)|(?!(?<=\d\.)\d))"
# A template's prefix length is a quarter of its word count, clamped to this range.
_PREFIX_WORD_COUNTS = (3, 12)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the primary ``licence``, its ``dice`` score and all ``licences`` for each ``doc_id``.

    ``templates`` holds (licence, text) pairs. Text is lowercased and split on anything other than
    letters, digits and dots in version numbers. Bigrams are counted with multiplicity. A passage
    must also contain every word of the licence identifier that appears in the template, so a
    different version or name does not match. Each passage is assigned the licence of its most
    similar template that meets the threshold. The primary licence comes from the match with the
    most shared bigrams, so a one-line notice cannot outrank a full licence text. Ties are broken by
    higher Dice score, then by licence identifier.

    Texts are never truncated. If nothing matches, as with null or empty text, ``licence`` and
    ``dice`` are null and ``licences`` is empty. Rows with the same id, including null, are
    aggregated together. Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "too many templates to broadcast; scan for them in several calls"
        )
    templates_df = _prepare_templates(documents.sparkSession, templates)
    template_columns = ["template", "licence", "template_size", "names"]
    index = _explode_bigrams(templates_df).groupBy(*template_columns, "bigram").count()

    template_rows = templates_df.collect()
    passages = _filter_candidate_passages(
        _extract_passages(documents, [row.words for row in template_rows]),
        template_rows,
        threshold,
    )
    shared_bigrams = _explode_bigrams(passages).join(F.broadcast(index), "bigram")
    shared_bigrams = shared_bigrams.where(
        _can_reach_threshold(F.col("size"), F.col("template_size"), threshold)
    )
    shared_bigrams = shared_bigrams.where(
        F.size(F.array_except("names", "own_names")) == 0
    )

    pair_keys = ["doc_id", "passage", "size", "template", "licence", "template_size"]
    overlap = F.least(F.size(F.collect_set("place")), F.col("count")).alias("common")
    by_bigram = shared_bigrams.groupBy(*pair_keys, "bigram", "count").agg(overlap)
    matches = (
        by_bigram.groupBy(*pair_keys)
        .agg(F.sum("common").alias("common"))
        .withColumn(
            "dice", 2 * F.col("common") / (F.col("size") + F.col("template_size"))
        )
        .where(F.col("dice") >= threshold)
    )

    match = F.struct(-F.col("common"), -F.col("dice"), "licence", "dice")
    best_match = F.min_by(match, F.struct(-F.col("dice"), match)).alias("match")
    by_passage = matches.groupBy("doc_id", "passage").agg(best_match)
    all_documents = by_passage.unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    return all_documents.groupBy("doc_id").agg(
        F.min("match")["licence"].alias("licence"),
        F.min("match")["dice"].alias("dice"),
        F.sort_array(F.collect_set("match.licence")).alias("licences"),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the index, ``licence``, ``words``, ``names`` and size of each template with a bigram."""
    pairs = F.lit([list(template) for template in templates]).cast(
        "array<array<string>>"
    )
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(pairs).alias("template", "pair")
    )
    texts = indexed.selectExpr("template", "pair[0] AS licence", "pair[1] AS text")
    tokenised = texts.withColumn("words", _words(_normalise_text(F.col("text")))).drop(
        "text"
    )
    identifier_words = F.array_intersect(
        _words(_normalise_text(F.col("licence"))), "words"
    ).alias("names")
    with_size = tokenised.select(
        "*", identifier_words, (F.size("words") - 1).alias("template_size")
    )
    return with_size.where("template_size > 0")


def _normalise_text(text: Column) -> Column:
    """Lowercase text and replace all but letters, digits, version dots and newlines with spaces."""
    return F.regexp_replace(F.lower(text), _SEPARATOR_PATTERN, " ")


def _words(normalised: Column) -> Column:
    return F.array_remove(
        F.split(F.replace(normalised, F.lit("\n"), F.lit(" ")), " "), ""
    )


def _listed(words: Iterable[str]) -> str:
    """Format normalised words as a list of SQL literals. They need no escaping and are never empty."""
    return ", ".join(f"'{word}'" for word in words) or "''"


def _extract_passages(
    documents: DataFrame, template_words: Sequence[list[str]]
) -> DataFrame:
    """Extract the full text, distinct paragraphs and lines, and prefix-matched spans as ``words``."""
    texts = documents.select("doc_id", _normalise_text(F.col("text")).alias("text"))
    segments = F.concat(
        F.array("text"), F.split("text", r"\n *\n"), F.split("text", "\n")
    )
    # The explodes block predicate pushdown, which would re-evaluate string expressions in filters.
    parts = texts.select(
        "doc_id", F.posexplode_outer(F.array_distinct(segments)).alias("nth", "text")
    )
    words = F.explode_outer(F.array(_words(F.col("text")))).alias("words")
    tokenised = parts.select("doc_id", "nth", F.xxhash64("text").alias("part"), words)
    full_span_sql = "array(named_struct('start', -1, 'words', words))"
    spans_sql = (
        f"IF(nth = 0, concat({full_span_sql}, {_runs(template_words)}), {full_span_sql})"
        if template_words
        else full_span_sql
    )
    passages = tokenised.selectExpr("doc_id", "part", f"inline_outer({spans_sql})")
    return passages.selectExpr("doc_id", "xxhash64(part, start) AS passage", "words")


def _runs(template_words: Sequence[list[str]]) -> str:
    """Build SQL that extracts a template-sized span of ``words`` at each template prefix match.

    Spans with the same ``start`` share a passage id, so only their best match is kept.
    """
    by_first_word = defaultdict(dict)
    for words in template_words:
        prefix = words[: sorted([len(words) // 4, *_PREFIX_WORD_COUNTS])[1]]
        span_spec = (
            f"named_struct('opening', array({_listed(prefix)}), 'size', {len(words)})"
        )
        by_first_word[words[0]][span_spec] = None
    when_clauses = (
        f"WHEN '{word}' THEN array({', '.join(specs)})"
        for word, specs in by_first_word.items()
    )
    return f"""flatten(array_compact(transform(words, (word, at) -> IF(
        word IN ({_listed(by_first_word)}),
        transform(
            filter(
                CASE word {" ".join(when_clauses)} END,
                shape -> slice(words, at + 1, size(shape.opening)) = shape.opening
            ),
            shape -> named_struct('start', at, 'words', slice(words, at + 1, shape.size))
        ),
        NULL
    ))))"""


def _filter_candidate_passages(
    passages: DataFrame, template_rows: Sequence, threshold: float
) -> DataFrame:
    """Keep passages that could reach the threshold, adding ``size`` and ``own_names`` columns."""
    vocabulary = _listed(sorted({word for row in template_rows for word in row.words}))
    identifier_words = _listed(
        sorted({name for row in template_rows for name in row.names})
    )
    # The accumulator is twice the in-vocabulary bigram count, plus 1 if the last word was in vocabulary.
    n_known_sql = f"""aggregate(words, 0, (tally, word) -> IF(
        word IN ({vocabulary}), tally + 1 + (tally & 1), tally & -2
    )) div 2"""
    with_counts = passages.selectExpr(
        "*", f"explode_outer(array({n_known_sql})) AS n_known"
    )
    with_size = with_counts.withColumn("size", F.size("words") - 1)
    max_template_size = max((row.template_size for row in template_rows), default=0)
    max_overlap = F.least("n_known", F.lit(max_template_size))
    candidates = with_size.where(
        (max_overlap > 0) & _can_reach_threshold(F.col("size"), max_overlap, threshold)
    )
    return candidates.selectExpr(
        "*", f"array_intersect(array({identifier_words}), words) AS own_names"
    )


def _explode_bigrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per hashed ``bigram``, with its position in ``place``."""
    n_bigrams = F.size("words") - 1
    pairs = F.arrays_zip(
        F.slice("words", 1, n_bigrams).alias("one"),
        F.slice("words", 2, n_bigrams).alias("two"),
    )
    exploded = df.select("*", F.posexplode(pairs).alias("place", "pair"))
    return exploded.withColumn("bigram", F.xxhash64("pair")).drop("words", "pair")


def _can_reach_threshold(
    size: Column, template_size: Column, threshold: float
) -> Column:
    """Check whether the Dice upper bound for these bigram counts meets the threshold."""
    return 2 * F.least(size, template_size) >= (threshold - 1e-9) * (
        size + template_size
    )
