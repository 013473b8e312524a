r"""Format conversations as training text with a loss mask, and parse them back losslessly.

A turn is serialized as ``<turn>ROLE<text>TEXT</turn>`` plus a newline. Within roles and texts, a
``<`` that would start a marker is escaped with a trailing backslash, as is one that is already
escaped: ``</turn>`` becomes ``<\/turn>``, which in turn becomes ``<\\/turn>``. This prevents text
from injecting a turn. All other characters are left unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellartext.llm.columns import bind_once, null_to_empty, record

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
_MARKER_SUFFIX = r"(\\*+(?:/?turn|text)>)"


def format_conversations(
    paths_df: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Build one ``formatted`` text per ``conv_id`` and ``branch`` of :func:`select_best_paths`.

    ``loss_spans`` holds the ``start`` and ``length``, in UTF-8 bytes, of each text of the trained
    role. A null role or text is written as an empty string, and texts are never truncated. Each row
    aggregates only the turns of a single path. Empty input produces empty output.
    """
    header = F.concat(F.lit(OPEN), escape(null_to_empty("role")), F.lit(BODY))
    turns_df = paths_df.withColumns(
        {"head": header, "body": escape(null_to_empty("text"))}
    )
    turn = F.concat("head", "body", F.lit(CLOSE))
    branch_window = Window.partitionBy("conv_id", "branch").orderBy("position")
    preceding = branch_window.rowsBetween(Window.unboundedPreceding, -1)
    start = F.zeroifnull(F.sum(F.octet_length(turn)).over(preceding)) + F.octet_length(
        "head"
    )
    span = record(start=F.col("start"), length=F.octet_length("body").cast("long"))
    sorted_turns = F.sort_array(
        F.collect_list(record(position=F.col("position"), piece=turn))
    )
    return (
        turns_df.withColumn("start", start)
        .groupBy("conv_id", "branch", "branch_score")
        .agg(
            F.array_join(sorted_turns["piece"], "").alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == trained_role, span))
            ).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text back into its ``(role, text)`` turns."""

    def parse_turn(parts: Column) -> Column:
        text = F.substring_index(parts[1], CLOSE, 1)
        return record(role=unescape(parts[0]), text=unescape(text))

    turns = F.filter(F.split(formatted, OPEN), lambda turn: turn != "")
    return F.transform(turns, lambda turn: bind_once(F.split(turn, BODY), parse_turn))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original texts covered by the loss mask, in order."""

    def extract(data: Column, span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = span["length"].cast("int")
        return unescape(F.substring(data, start, length).cast("string"))

    return bind_once(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda s: extract(data, s)),
    )


def escape(text: Column) -> Column:
    """Escape all template markers in a text."""
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX}", "<$1")
