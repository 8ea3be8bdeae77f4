r"""Column expressions for a chat template that round-trips losslessly.

A conversation is ``<s>`` followed by its turns. User turns are formatted as ``[INST]text[/INST]``
and all others as ``<role>name</role>text</s>``. Control tokens inside a text or role name are
escaped with a backslash after their first character: ``</s>`` becomes ``<\/s>``, and ``<\/s>``
gains another backslash. All other text is unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.expressions import bind_once

BOS_TOKEN = "<s>"
USER, ASSISTANT = "user", "assistant"

_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+/?(?:s>|role>|INST\]))"
_TURN_PATTERN = r"(?s)\[INST\](.*?)\[/INST\]|<role>(.*?)</role>(.*?)</s>"


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return F.regexp_replace(text, rf"[<\[]{_CONTROL_TOKEN_LOOKAHEAD}", r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def turn_prefix(role: Column) -> Column:
    """Return the opening delimiter of a turn for the given role."""
    role_tag = F.concat(F.lit("<role>"), escape(role), F.lit("</role>"))
    return F.when(role == USER, "[INST]").otherwise(role_tag)


def turn_suffix(role: Column) -> Column:
    """Return the closing delimiter of a turn for the given role."""
    return F.when(role == USER, "[/INST]").otherwise("</s>")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        user_text, role_name, role_text = (
            F.regexp_extract(turn, _TURN_PATTERN, group) for group in (1, 2, 3)
        )
        is_user = turn.startswith("[")
        return F.struct(
            F.when(is_user, USER).otherwise(unescape(role_name)).alias("role"),
            unescape(F.when(is_user, user_text).otherwise(role_text)).alias("text"),
        )

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 0), parse_turn
    )


def extract_spans(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each byte span in a formatted conversation."""

    def decode_spans(utf8: Column) -> Column:
        return F.transform(
            spans,
            lambda span: unescape(
                utf8.substr(span.start + 1, span.length).cast("string")
            ),
        )

    return bind_once(formatted.cast("binary"), decode_spans)
