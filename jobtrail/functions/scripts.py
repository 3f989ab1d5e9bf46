"""Column expressions for the source code of submitted scripts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
)

# SQL keywords that directly precede a table name, and the action implied by each leading keyword.
_SQL_KEYWORDS_PATTERN = "from|join|insert (?:into|overwrite)(?: table)?|create table(?: if not exists)?|drop table(?: if exists)?"
_ACTION_BY_KEYWORD = {
    "from": "read",
    "join": "read",
    "insert": "write",
    "create": "create",
    "drop": "drop",
}

_COMMENT_LINE_PATTERN = r"(?md)^[ \t]*#.*"
# A token consists of letters, digits, underscores and dots. Anything else, including quotes, is a delimiter.
_TABLE_REFERENCE_PATTERN = (
    rf"(?i)(?<![\w.])(?:{_SQL_KEYWORDS_PATTERN}) \w++\.\w++(?!\.)".replace(
        " ", r"[^\w.]++"
    )
)
_LAST_WORD_PATTERN = r"(?s).*[^\w.]([\w.]+)"


def extract_table_references(code: Column) -> Column:
    """Extract the distinct (``table_name``, ``action``) pairs from a script in a single pass.

    Only names of the form ``database.table`` are matched, and comment lines are ignored. The action is read,
    write, create or drop.
    """
    action_by_keyword = map_from_arrays(
        lit(list(_ACTION_BY_KEYWORD)), lit(list(_ACTION_BY_KEYWORD.values()))
    )

    def parse_reference(reference: Column) -> Column:
        # Extract tokens before lowercasing: some delimiter characters lowercase to an ASCII letter.
        action = action_by_keyword[lower(regexp_extract(reference, r"\w+", 0))]
        return struct(
            lower(regexp_extract(reference, _LAST_WORD_PATTERN, 1)).alias("table_name"),
            action.alias("action"),
        )

    code_without_comments = regexp_replace(code, _COMMENT_LINE_PATTERN, "")
    return array_distinct(
        transform(
            regexp_extract_all(code_without_comments, lit(_TABLE_REFERENCE_PATTERN), 0),
            parse_reference,
        )
    )


def get_tables_by_action(references: Column, action: str) -> Column:
    """Return the table names with the given ``action`` from the output of `extract_table_references`."""
    return F.filter(references, lambda reference: reference["action"] == action)[
        "table_name"
    ]
