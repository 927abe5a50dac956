"""Licence detection for each file in a repository.

Licence files and notices embedded in other files are matched to templates by cosine similarity of
sparse TF-IDF vectors. A file without a notice inherits from the nearest ancestor directory that
contains a licence file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from weekahead.llm.batches import null_to_empty
from weekahead.llm.licence_templates import PROPRIETARY, TEMPLATES
from weekahead.operators.joins import salted_join
from weekahead.sources.storage import materialize
from weekahead.sources.tables import create_small_df

MIN_SIMILARITY = 0.75

# Assigned to a licence file that matches no template. Overrides licences in ancestor directories.
UNKNOWN = "NOASSERTION"

_LICENCE_FILE_PATTERN = r"(?i)^((un)?licen[cs]es?|copying|copyright)([-_][\w.-]*?)?(\.(txt|md|rst|html?|lesser|lib))?$"
_SOURCE_FILE_PATTERN = (
    r"(?i)\.(c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|sh|ts|xml|ya?ml)$"
)

# Keywords that mark a paragraph or line as part of a notice. All are lowercase.
_LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "public domain",
    "unencumbered",
    "released under",
    "distributed under",
    "creative commons",
    "cc0",
)

# In standard notices, every line is within this many lines of a keyword.
_KEYWORD_CONTEXT_LINES = 3

_BLANK_LINE_PATTERN = r"\n[ \t\r#*/;%!-]*\n"
_COPYRIGHT_HOLDER_PATTERN = r"(?m)copyright\s*(\(c\)|©|\d{4}).{0,200}?(?=all rights|licen|released|permission|$)"
_VERSION_AFFIX_PATTERN = r"\bv(?=\d)|(?<=\d)\.0\b"

# IDF weights for a term that appears in every licence, and for one that appears in none.
_COMMON_TERM_WEIGHT = 0.3
_UNSEEN_TERM_WEIGHT = 1.0


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licences that apply to each row of ``doc_id``, ``repo``, ``path`` and ``text``.

    ``own_licence`` and ``similarity`` describe the best match within the file itself, with ties
    broken by identifier order. ``licences`` contains that match, or otherwise all licences declared
    in ``inherited_from``, the nearest directory with licence files. ``origin`` is ``own``,
    ``inherited`` or ``none``.

    Null text has no notice. A file without a repo or path neither inherits nor propagates licences.
    Duplicate rows are preserved, and other columns are not read.
    """
    files_with_notices = materialize(_with_notices(files))
    notices = (
        files_with_notices.filter("notice != ''")
        .select("digest", "notice")
        .dropDuplicates(["digest"])
    )
    matches = _find_best_matches(notices, templates, min_similarity)
    fallback = when(col("is_licence_file"), UNKNOWN)
    matched_files = materialize(
        salted_join(files_with_notices.drop("notice"), matches, ["digest"], "left")
        .withColumn("own_licence", coalesce("licence", fallback))
        .drop("digest", "licence")
    )
    has_own = col("own_licence").isNotNull()
    has_inherited = col("nearest").isNotNull()
    inherited_licences = coalesce("nearest.licences", array())
    return salted_join(
        matched_files, _find_nearest_licence_files(matched_files), ["place"], "left"
    ).select(
        "doc_id",
        "repo",
        "path",
        "own_licence",
        "similarity",
        when(has_own, array("own_licence"))
        .otherwise(inherited_licences)
        .alias("licences"),
        when(has_own, "own")
        .when(has_inherited, "inherited")
        .otherwise("none")
        .alias("origin"),
        when(~has_own, col("nearest.directory")).alias("inherited_from"),
    )


def _has_keyword(text: Column) -> Column:
    return array_contains(
        array(*(text.contains(keyword) for keyword in _LICENCE_KEYWORDS)), True
    )


def _keyword_segments(text: Column | str, separator: str) -> Column:
    return F.filter(split(text, separator), _has_keyword)


def _extract_keyword_context(text: str) -> Column:
    """Extract the lines near a licence keyword, replacing each omitted run with a blank line."""
    lines = split(text, r"\n")

    def join_context_lines(keyword_flags: Column) -> Column:
        def line_or_blank(line: Column, line_idx: Column) -> Column:
            nearby_flags = (
                get(keyword_flags, line_idx + offset)
                for offset in range(-_KEYWORD_CONTEXT_LINES, _KEYWORD_CONTEXT_LINES + 1)
            )
            return when(greatest(*nearby_flags), line).otherwise("")

        return array_join(transform(lines, line_or_blank), "\n")

    # Bind the flags to a lambda variable so they are evaluated once rather than once per line.
    context = transform(array(transform(lines, _has_keyword)), join_context_lines)[0]
    return regexp_replace(context, r"\n{3,}", "\n\n")


def _with_notices(files: DataFrame) -> DataFrame:
    """Add each file's ``notice`` and ``place`` (repo followed by directories; empty if unknown)."""
    path_parts = F.filter(split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    file_name = try_element_at(path_parts, lit(-1))
    location = F.slice(
        array_prepend(path_parts, col("repo").cast("string")), 1, array_size(path_parts)
    )
    is_licence_file = file_name.rlike(_LICENCE_FILE_PATTERN) & ~file_name.rlike(
        _SOURCE_FILE_PATTERN
    )
    normalized_files = files.select(
        "doc_id",
        "repo",
        "path",
        coalesce(when(col("repo").isNotNull(), location), array()).alias("place"),
        coalesce(is_licence_file, lit(False)).alias("is_licence_file"),
        lower(null_to_empty("text")).alias("text"),
    )
    notice = (
        when(col("is_licence_file"), col("text"))
        .when(_has_keyword(col("text")), _extract_keyword_context("text"))
        .otherwise("")
    )
    files_with_notices = normalized_files.withColumn("notice", notice).drop("text")
    return files_with_notices.withColumn("digest", unhex(sha2("notice", 256)))


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute ``1 + ln(count)`` per unigram and bigram, ignoring copyright holders and years."""
    cleaned = regexp_replace(
        regexp_replace("passage", _COPYRIGHT_HOLDER_PATTERN, " "),
        _VERSION_AFFIX_PATTERN,
        "",
    )
    normalized = replace(cleaned, lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalized, lit(r"\d+\.\d+|[\p{L}\d]+"), 0)
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda left, right: concat(left, lit(" "), right)
    )
    terms = passages.select(*keys, words.alias("words")).select(
        *keys, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("frequency"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each term's IDF (``rarity``) and L2-normalised ``postings``."""
    rows = [
        (template_id, licence, text.lower())
        for template_id, (licence, text) in enumerate(templates)
    ]
    templates_df = create_small_df(
        spark, rows, "template int, licence string, passage string"
    ).coalesce(1)
    n_licences = len({licence for licence, _ in templates})
    doc_frequency = size(collect_set("licence").over(Window.partitionBy("term")))
    tfidf = (
        _term_frequencies(templates_df, "template", "licence")
        .withColumn(
            "rarity", log((1 + n_licences) / (1 + doc_frequency)) + _COMMON_TERM_WEIGHT
        )
        .withColumn("weight", col("frequency") * col("rarity"))
    )
    l2_norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    normalized = tfidf.withColumn("weight", col("weight") / l2_norm)
    posting = struct("template", "licence", "weight")
    return normalized.groupBy("term", "rarity").agg(
        collect_list(posting).alias("postings")
    )


def _find_best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``licence`` and its ``similarity`` for each distinct notice with a match.

    Candidate passages are the full notice, its keyword paragraphs (both concatenated and
    individually), and each of its keyword lines.
    """
    paragraphs = _keyword_segments("notice", _BLANK_LINE_PATTERN)
    full_texts = array("notice", array_join(paragraphs, "\n\n"))
    candidates = array_distinct(
        concat(full_texts, paragraphs, _keyword_segments("notice", r"\n"))
    )
    passages = notices.select(
        "digest", posexplode(candidates).alias("reading", "passage")
    )
    index = broadcast(
        materialize(_build_template_index(notices.sparkSession, templates))
    )
    tfidf = (
        _term_frequencies(passages, "digest", "reading")
        .join(index, "term", "left")
        .withColumn(
            "own", col("frequency") * coalesce("rarity", lit(_UNSEEN_TERM_WEIGHT))
        )
    )
    l2_norm = sqrt(F.sum(col("own") ** 2).over(Window.partitionBy("digest", "reading")))
    similarities = (
        tfidf.withColumn("own", col("own") / l2_norm)
        .select("digest", "reading", "own", inline("postings"))
        .groupBy("digest", "reading", "template", "licence")
        .agg(F.round(F.sum(col("own") * col("weight")), 9).alias("similarity"))
    )
    sort_key = struct(col("licence") == PROPRIETARY, -col("similarity"), "licence")
    matches_by_digest = similarities.filter(
        col("similarity") >= min_similarity
    ).groupBy("digest")
    best_matches = matches_by_digest.agg(
        min_by(struct("licence", "similarity"), sort_key).alias("best")
    )
    return best_matches.select("digest", "best.*")


def _find_nearest_licence_files(matched_files: DataFrame) -> DataFrame:
    """Map each ``place`` at or below a licence file to the ``nearest`` directory and licences."""
    files_with_location = matched_files.filter(size("place") > 0)
    directory_licences = (
        files_with_location.filter("is_licence_file")
        .groupBy(col("place").alias("ancestor"))
        .agg(sort_array(collect_set("own_licence")).alias("licences"))
    )
    prefixes = transform("place", lambda _, depth: F.slice("place", 1, depth + 1))
    ancestors = (
        files_with_location.select("place")
        .distinct()
        .withColumn("ancestor", explode(prefixes))
    )
    directory = array_join(F.slice("ancestor", 2, size("ancestor")), "/").alias(
        "directory"
    )
    nearest = max_by(struct(directory, "licences"), size("ancestor"))
    licensed_ancestors = salted_join(ancestors, directory_licences, ["ancestor"])
    return licensed_ancestors.groupBy("place").agg(nearest.alias("nearest"))
