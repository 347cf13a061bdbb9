"""Document keys for the operators that compare documents with one another.

Ids should be unique, but duplicates are tolerated. A document's key combines its id with a hash of its text, so
different texts with the same id get different keys and duplicate rows share one. Null ids sort first.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.llm.scratch import broadcast_if_small, save_and_sum

_NULL_ID_SENTINEL = f"{-(2**63)}L"

TEXT_EXPR = "coalesce(text, '')"
ID = f"coalesce(CAST(doc_id AS long), {_NULL_ID_SENTINEL})"
DOC_KEY_EXPR = f"named_struct('id', {ID}, 'variant', xxhash64({TEXT_EXPR}))"
DOC_KEY_TYPE = "struct<id: long, variant: long>"
DOC_KEY_ARROW_TYPE = pa.struct([("id", pa.int64()), ("variant", pa.int64())])
DOC_KEY_BYTES = 48

# For operators that work on words rather than bytes: invalid UTF-8 becomes the replacement character.
UTF8_TEXT_EXPR = f"make_valid_utf8({TEXT_EXPR})"


def select_keyed_text(docs_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the document key ``doc`` and the ``text``, followed by ``extra_exprs``."""
    return docs_df.selectExpr(
        f"{DOC_KEY_EXPR} AS doc", f"{TEXT_EXPR} AS text", *extra_exprs
    )


def to_external_id(internal_id: str) -> str:
    """Return a SQL expression that converts the id in a ``doc`` key back to a nullable ``doc_id``."""
    return f"nullif({internal_id}, {_NULL_ID_SENTINEL})"


def drop_marked_duplicates(docs_df: DataFrame, marked_df: DataFrame) -> DataFrame:
    """Drop documents marked as not ``kept``, and deduplicate each kept document to a single row.

    ``marked_df`` has ``doc`` and ``kept`` for every row in a duplicate group. All other rows pass through unchanged.
    """
    affected_df = (
        marked_df.groupBy("doc", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    affected_df, num_affected, num_kept_duplicates = save_and_sum(
        affected_df, "1", "CAST(kept AS int)"
    )
    affected_df = broadcast_if_small(affected_df, num_affected * DOC_KEY_BYTES)
    keyed_df = docs_df.select(
        F.expr(f"{DOC_KEY_EXPR} AS doc"), F.struct("*").alias("row")
    )
    result_df = keyed_df.join(affected_df, "doc", "left_anti")
    if num_kept_duplicates:
        result_df = result_df.unionByName(
            keyed_df.join(
                affected_df.filter("kept"), "doc", "left_semi"
            ).dropDuplicates(["doc"])
        )
    return result_df.select("row.*")
