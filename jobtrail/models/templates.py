"""Mine message templates from log lines.

Numbers, paths, lists and quoted values are masked with regular expressions, producing a line's *shape*.
Other variables, such as names, are inferred from the distinct shapes: a word is treated as variable if it is much
less frequent than the words around it. Counting shapes instead of lines gives a message the same weight
no matter how often it is logged. The approach is based on Vaarandi, "A Data Clustering Algorithm for Mining
Patterns From Event Logs" (2003).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    get,
    length,
    ltrim,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from jobtrail.functions.text import mask_digits, null_to_empty
from jobtrail.operators import number_sets
from jobtrail.operators.joins import lookup_join
from jobtrail.sources.scratch import materialize

WILDCARD = "<*>"
MIN_VARIANTS = 3

# These patterns apply to masked lines (the ``outline`` column), where every number has been replaced with 0.
_MASKED_TIMESTAMP_PATTERN = r"\A0-0-0 0:0:0 "
_VALUE_CHAR_PATTERN = r"[\w./\-]"
_QUOTED_PATTERN = "'[^']*+'|\"[^\"]*+\""
_LIST_PATTERN = (
    rf"{_VALUE_CHAR_PATTERN}++(?:(?:, | -?> | \| ){_VALUE_CHAR_PATTERN}++){{3,}}+"
)
_NUMBER_OR_PATH_PATTERN = rf"(?={_VALUE_CHAR_PATTERN}*?[0/]){_VALUE_CHAR_PATTERN}++"
_VARIABLE_PATTERN = rf"(?U)(?<!{_VALUE_CHAR_PATTERN})(?:{_QUOTED_PATTERN}|{_LIST_PATTERN}|{_NUMBER_OR_PATH_PATTERN})"
_LEVEL_AND_LOGGER_PATTERN = r"\A(?:DEBUG|INFO|WARN|ERROR) [A-Za-z]+:(?= |\z)"


def _mask_line_numbers() -> Column:
    """Replace every number in a line with 0. This cheap pass greatly reduces the number of distinct lines."""
    return mask_digits(null_to_empty("line"), "0").alias("outline")


def _mask_variables(masked_line: Column) -> Column:
    """Strip the timestamp, replace regex-matched variables with wildcards and normalize whitespace."""
    with_wildcards = regexp_replace(
        regexp_replace(masked_line, _MASKED_TIMESTAMP_PATTERN, ""),
        _VARIABLE_PATTERN,
        WILDCARD,
    )
    return trim(regexp_replace(with_wildcards, r"\s+", " "))


def learn_templates(shapes: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Infer the ``template`` for each distinct ``shape``.

    Shapes are grouped by level, logger and word count. A word's support is the number of shapes in the group
    that have it at the same position. Words with at most 1/``min_variants`` of their shape's median support
    become wildcards, provided that at least ``min_variants`` shapes share the resulting template.
    """
    candidates = materialize(
        _with_word_supports(shapes).select(
            "shape", _build_candidate_template(min_variants).alias("draft")
        )
    )
    template = when(col("count") >= min_variants, col("draft")).otherwise(col("shape"))
    return lookup_join(candidates, candidates.groupBy("draft").count(), "draft").select(
        "shape", template.alias("template")
    )


def _with_word_supports(shapes: DataFrame) -> DataFrame:
    """Split each shape into ``source`` (level and logger) and ``words``, and add the per-word ``supports``."""
    source = regexp_extract("shape", _LEVEL_AND_LOGGER_PATTERN, 0)
    message_words = split(ltrim(substr("shape", length(source) + 1)), " ")
    # Key the exploded words by a hash of the shape, since the shape itself may be very long.
    tokenized = shapes.withColumns(
        {"shape_id": unhex(md5("shape")), "source": source, "words": message_words}
    )
    words = tokenized.select(
        "shape_id",
        "source",
        size("words").alias("n_words"),
        posexplode("words").alias("pos", "word"),
    )
    key_cols = ["source", "n_words", "pos", "word"]
    counts = (
        words.filter(col("word") != WILDCARD)
        .groupBy(*key_cols)
        .agg(count("*").alias("support"))
    )
    supports = sort_array(collect_list(struct("pos", "support")))["support"].alias(
        "supports"
    )
    return tokenized.join(
        lookup_join(words, counts, key_cols).groupBy("shape_id").agg(supports),
        "shape_id",
    )


def _build_candidate_template(min_variants: int) -> Column:
    """Build a template from `_with_word_supports` output by masking words whose support is far below the median."""
    sorted_supports = sort_array(array_compact("supports"))
    # Repeat the median in an array so it is computed once; inside the lambda it would be recomputed for every word.
    medians = array_repeat(
        get(sorted_supports, shiftright(size(sorted_supports), 1)), size("supports")
    )
    variable_flags = zip_with(
        "supports", medians, lambda support, median: support * min_variants <= median
    )
    masked_words = zip_with(
        "words",
        variable_flags,
        lambda word, is_variable: when(is_variable, WILDCARD).otherwise(word),
    )
    return trim(concat_ws(" ", "source", masked_words))


def _hash_masked_line() -> Column:
    return xxhash64(_mask_line_numbers()).alias("outline_id")


def _build_template_lookup(logs: DataFrame, min_variants: int) -> DataFrame:
    """Map ``outline_id`` to ``template``. Only distinct masked lines are shuffled as text; log lines join on the ID."""
    shapes = materialize(
        logs.select(_mask_line_numbers())
        .distinct()
        .select(
            xxhash64("outline").alias("outline_id"),
            _mask_variables(col("outline")).alias("shape"),
        )
    )
    templates = learn_templates(shapes.select("shape").distinct(), min_variants)
    return materialize(lookup_join(shapes, templates, "shape").drop("shape"))


def assign_templates(logs: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Deduplicate log lines and assign each a ``template`` and a ``template_id`` derived only from the template."""
    lines = number_sets.deduplicate_by_word(
        logs.select("session_id", "line_no", _hash_masked_line()),
        ["session_id"],
        "line_no",
    )
    tagged_lines = lookup_join(
        lines, _build_template_lookup(logs, min_variants), "outline_id"
    )
    return tagged_lines.select(
        "session_id", "line_no", xxhash64("template").alias("template_id"), "template"
    )


def build_template_catalog(tagged_lines: DataFrame) -> DataFrame:
    """Count lines and distinct sessions per template in the output of `assign_templates`."""
    return tagged_lines.groupBy("template_id", "template").agg(
        count("*").alias("n_lines"), count_distinct("session_id").alias("n_sessions")
    )


def count_session_templates(
    logs: DataFrame, min_variants: int = MIN_VARIANTS
) -> DataFrame:
    """Count lines (``n_lines``) per session and template, giving a bag-of-templates representation of each log."""
    bitmaps = number_sets.pack_bitmaps(
        logs, ["session_id", _hash_masked_line()], "line_no"
    )
    tagged_bitmaps = lookup_join(
        bitmaps, _build_template_lookup(logs, min_variants), "outline_id"
    )
    return materialize(
        tagged_bitmaps.groupBy("session_id", "template").agg(
            number_sets.cardinality().alias("n_lines")
        )
    )


def count_tagged_session_templates(tagged_lines: DataFrame) -> DataFrame:
    """Compute the same counts as `count_session_templates` from the output of `assign_templates`."""
    return materialize(
        tagged_lines.groupBy("session_id", "template").agg(count("*").alias("n_lines"))
    )
